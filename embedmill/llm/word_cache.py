"""Word-level token cache, so that each distinct word is tokenized only once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKEN_IDS_TYPE = pa.list_(pa.int32())


class WordCache:
    """Per-worker LRU cache of token ids by word, capped at `n_bytes`; it never affects results."""

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray], n_bytes: int):
        self._encode_words = encode_words
        self._n_bytes = n_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], TOKEN_IDS_TYPE)

    def encode(self, words: pa.Array, text_offsets: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text, given a flat word array and each text's offset."""
        encoded = pc.dictionary_encode(words.cast(pa.large_string()))
        dict_indices = pc.index_in(self._words, encoded.dictionary)
        hits = dict_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(encoded.dictionary)), hits)
        new_ids = self._encode_words(encoded.dictionary.take(misses))
        ids = pa.concat_arrays([self._ids.filter(dict_indices.is_valid()), new_ids])
        ids = ids.take(np.argsort(np.concatenate([hits, misses])))
        self._remember(encoded.dictionary, ids, dict_indices.is_null())

        ids_by_word = ids.take(encoded.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(text_offsets), ids_by_word.values
        )

    def _remember(
        self, words: pa.Array, ids: pa.ListArray, unused_mask: pa.BooleanArray
    ) -> None:
        words = pa.concat_arrays([words, self._words.filter(unused_mask)])
        ids = pa.concat_arrays([ids, self._ids.filter(unused_mask)])
        n_retained = (
            len(words) * self._n_bytes // max(self._n_bytes, words.nbytes + ids.nbytes)
        )
        self._words, self._ids = words[:n_retained], ids[:n_retained]
