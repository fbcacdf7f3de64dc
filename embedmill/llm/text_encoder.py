"""Batch text encoding with the Hugging Face tokenizers package and a word-level cache."""

import string
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from embedmill.llm.word_cache import TOKEN_IDS_TYPE, WordCache

# End of the Latin, Greek and Cyrillic code points, whose letters never combine with each other.
SIMPLE_SCRIPTS_END = 0x500
CACHE_BYTES = 24 << 20
MAX_CACHED_SUFFIXES = 1024
MAX_CACHED_SUFFIX_LENGTH = 16


class TextEncoder:
    """Encodes texts to the same ids as the tokenizer does with `add_special_tokens=False`.

    If the tokenizer discards whitespace, each distinct word is encoded once and cached. Most words
    are letters with optional trailing punctuation, and preprocessing them costs more than running
    the model. Each letter's normalized form is therefore precomputed, and runs of letters are
    passed directly to the model.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._cache = WordCache(self._encode_words, CACHE_BYTES)
        self._ending_ids = lru_cache(MAX_CACHED_SUFFIXES)(self._ids)
        one_ids = self._ids("one")
        two_ids = self._ids("two")
        self._by_word = all(
            self._ids(f"one{sep}two") == one_ids + two_ids for sep in string.whitespace
        )
        self._breaks = {
            char
            for char in string.punctuation
            if self._ids(f"one{char}") == one_ids + self._ids(char)
        }
        self._letters = self._plain_letters()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if not self._by_word:
            return pa.array(map(self._ids, texts.to_pylist()), TOKEN_IDS_TYPE)
        words = pc.ascii_split_whitespace(texts)
        return self._cache.encode(words.values, words.offsets)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        letters = "".join(self._letters)
        translation_table = str.maketrans(self._letters)
        ids = []
        offsets = [0]
        tokenize = self._tokenizer.model.tokenize
        for word in words.to_numpy(zero_copy_only=False):
            suffix = word.lstrip(letters)
            if suffix and (
                suffix[0] not in self._breaks or len(suffix) > MAX_CACHED_SUFFIX_LENGTH
            ):
                ids += self._ids(word)
            else:
                if stem := word.removesuffix(suffix):
                    ids += [
                        token.id
                        for token in tokenize(stem.translate(translation_table))
                    ]
                ids += self._ending_ids(suffix)
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            offsets, pa.array(ids, TOKEN_IDS_TYPE.value_type)
        )

    def _plain_letters(self) -> dict[str, str]:
        """Map each letter that does not split a word to its normalized, pre-tokenized form."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if pre_tokenizer is None or any(
            token.content[0].isalpha() for token in added_tokens
        ):
            return {}

        def pre_tokenize(text: str) -> list[str]:
            normalized = text if normalizer is None else normalizer.normalize_str(text)
            return [piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)]

        letters = filter(str.isalpha, map(chr, range(SIMPLE_SCRIPTS_END)))
        normalized_forms = {letter: "".join(pre_tokenize(letter)) for letter in letters}
        return {
            letter: form
            for letter, form in normalized_forms.items()
            if pre_tokenize(f"a{letter}a") == [f"a{form}a"]
        }
