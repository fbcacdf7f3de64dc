"""Language identification by cross-parsing entropy (Ziv and Merhav, 1993).

Each language has a corpus of labelled text. A document is greedily parsed into the longest phrases
that occur in that corpus, which its suffix automaton finds in one step per byte. Encoding a phrase
costs the logarithm of the corpus length, and the language with the lowest total cost is predicted.

Texts are normalized to lower-case letters and single spaces, then split into segments of
`SEGMENT_BYTES` bytes that run through an automaton in a vectorized pass. Each segment's start state
is corrected to match the previous segment's end state, so the phrases are exactly those of a
sequential pass over the whole text.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embedmill.batches import build_list_array, to_blobs
from embedmill.functions.literals import typed_literal
from embedmill.llm.arrays import lengths_to_offsets, parent_indices
from embedmill.llm.fitting import hash_uniform, cache_per_worker
from embedmill.llm.texts import (
    LOWER,
    SPACE,
    UPPER,
    limit_arrow_batch_size,
    classify_characters,
    map_texts,
    make_text_udf,
    to_space_terminated_bytes,
    sanitized_text,
)

UNDETERMINED = "und"
SEGMENT_BYTES = 256
PADDING = 0
# Parses that start at different offsets usually converge within this many bytes.
WARMUP_BYTES = 64
# Cost per byte, in nats, if the text is in none of the known languages.
LITERAL_COST = np.log(64)
# Phrases are not independent, so cost differences overstate the log odds by about this factor.
TEMPERATURE = 4.0


@dataclass(frozen=True)
class LanguageModel:
    """A language identification model that holds one reference corpus per language."""

    corpora: Mapping[str, bytes]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        *,
        corpus_bytes: int = 32_000,
        docs_per_language: int = 1000,
        max_languages: int = 256,
    ) -> "LanguageModel":
        """Fit on `doc_id`, `text` and `lang`, ignoring rows with a null language or no letters.

        Samples about `docs_per_language` documents per language by id hash, then samples distinct
        segments from those, also by hash, up to `corpus_bytes` in total. Raises `ValueError` if
        there are more than `max_languages` languages. The model size is bounded by
        `corpus_bytes * max_languages`; each worker needs 100 to 400 bytes per corpus byte.
        """
        train_df = labelled.select("doc_id", "text", "lang").filter(
            F.col("lang").isNotNull()
        )
        counts = train_df.groupBy("lang").count().take(max_languages + 1)
        if len(counts) > max_languages:
            raise ValueError(
                f"there are more than {max_languages} languages; raise max_languages"
            )
        fractions = typed_literal(
            {lang: docs_per_language / n for lang, n in counts}, "map<string,double>"
        )
        sample = train_df.filter(hash_uniform("doc_id") < fractions[F.col("lang")])

        def split_into_segments(texts: pa.Array) -> list[pa.Array]:
            segments, n_segments = to_letter_segments(texts)
            return [build_list_array(to_blobs(segments), n_segments)]

        hash_window = Window.partitionBy("lang").orderBy(
            F.xxhash64("stretch"), "stretch"
        )
        segments_df = (
            map_texts(
                sample, split_into_segments, "stretches array<binary>", keep=["lang"]
            )
            .select("lang", F.explode("stretches").alias("stretch"))
            .distinct()
            .withColumn("place", F.row_number().over(hash_window))
            .filter(F.col("place") <= max(1, corpus_bytes // SEGMENT_BYTES))
            .groupBy("lang")
            .agg(F.sort_array(F.collect_list("stretch")))
        )
        corpora = {
            lang: b"".join(segments) for lang, segments in sorted(segments_df.collect())
        }
        return cls(
            {
                lang: corpus.replace(bytes([PADDING]), b"")
                for lang, corpus in corpora.items()
            }
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `lang_pred` and `score` for each row, including duplicates.

        The score, from 0 to 1, is the predicted language's likelihood normalized over all languages
        and an unknown-language baseline, so it is low for texts that are ambiguous, random or in an
        unknown script. Ties go to the first language in code point order. Texts are never
        truncated. Null texts and texts without letters get `und` with score 0, as does every text
        if the model has no languages.
        """
        get_parser = cache_per_worker(
            docs.sparkSession, lambda: CrossParser(self.corpora)
        )
        return map_texts(
            docs, lambda texts: get_parser()(texts), "lang_pred string, score double"
        )

    def keep_identified(self, docs: DataFrame, min_score: float = 0.5) -> DataFrame:
        """Filter to rows whose `identify` score is at least `min_score`, preserving all columns.

        If there is a `lang` column, its nulls are filled with the predicted language. Raises
        `ValueError` if the model has no languages, since every row would be dropped.
        """
        if not self.corpora:
            raise ValueError(
                "no language was learnt: no row has both a `lang` and letters"
            )
        get_parser = cache_per_worker(
            docs.sparkSession, lambda: CrossParser(self.corpora)
        )

        def predict_if_confident(texts: pa.Array) -> np.ndarray:
            languages, scores = get_parser()(texts)
            return np.where(scores >= min_score, languages, None)

        # Mark the UDF nondeterministic, or the filter on its result would parse every text again.
        prediction = make_text_udf(predict_if_confident, "string").asNondeterministic()(
            sanitized_text()
        )
        df = limit_arrow_batch_size(docs).select(
            F.struct("*").alias("row"), prediction.alias("found")
        )
        df = df.filter("found IS NOT NULL")
        row = F.col("row")
        overrides = {"lang": F.coalesce(row["lang"], "found")}
        return df.select(
            [overrides.get(name, row[name]).alias(name) for name in docs.columns]
        )


class CrossParser:
    """A per-worker classifier that holds one automaton per language."""

    def __init__(self, corpora: Mapping[str, bytes]):
        self._names = np.array([*corpora, UNDETERMINED], object)
        self._automata = [PhraseAutomaton(corpus) for corpus in corpora.values()]
        # A phrase is encoded as a corpus position, or as a literal byte missing from the corpus.
        self._phrase_costs = np.log([len(corpus) + 256 for corpus in corpora.values()])

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the predicted language and score of each text."""
        if not self._automata:
            return [np.repeat(self._names, len(texts)), np.zeros(len(texts))]
        segments, n_segments = to_letter_segments(texts)
        text_indices = parent_indices(n_segments)
        costs = self._costs(segments, continues=np.diff(text_indices, prepend=-1) == 0)
        costs = np.array(
            [np.bincount(text_indices, cost, len(texts)) for cost in costs]
        )
        odds = np.exp((costs.min(axis=0) - costs) / TEMPERATURE)
        predicted = np.where(n_segments > 0, costs[:-1].argmin(axis=0), -1)
        return [
            self._names[predicted],
            odds[:-1].max(axis=0) / odds.sum(axis=0) * (n_segments > 0),
        ]

    def _costs(
        self, segments: np.ndarray, continues: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the per-segment costs for each language, then for the unknown-language baseline."""
        steps = np.ascontiguousarray(segments.T)
        for automaton, cost in zip(self._automata, self._phrase_costs):
            yield automaton.count_phrases(steps, continues) * cost
        yield np.count_nonzero(segments != PADDING, axis=1) * LITERAL_COST


class PhraseAutomaton:
    """A suffix automaton stored as a dense transition table; a mismatch starts the next phrase.

    The first rows of the table are copies of the states one byte away from the initial state.
    They are entered only on a mismatch, so the number of visits to them is the number of phrases.
    """

    def __init__(self, corpus: bytes):
        alphabet = [PADDING, *sorted(set(corpus))]
        unknown = len(alphabet)
        self._columns = bytes(
            alphabet.index(b) if b in alphabet else unknown for b in range(256)
        )
        self._width = width = unknown + 1
        transitions = _build_suffix_automaton(corpus.translate(self._columns))
        # The last row is the idle state, which matches nothing: texts start in it and padding leads to it.
        self._idle = width + len(transitions)
        table = np.empty((self._idle + 1, width), np.min_scalar_type(self._idle))
        table[:] = [self._idle, *range(1, width)]
        edges = [
            (state, *edge)
            for state, row in enumerate(transitions)
            for edge in row.items()
        ]
        states, columns, targets = np.array(edges, np.int64).reshape(-1, 3).T
        table[width + states, columns] = width + targets
        table[1:unknown] = table[table[width, 1:unknown]]
        self._table = table.ravel()

    def count_phrases(self, steps: np.ndarray, continues: np.ndarray) -> np.ndarray:
        """Count the phrases starting in each segment; row i of `steps` is byte i of every segment.

        A segment that `continues` the previous one gets a speculative start state from a warm-up
        over that segment's last bytes, and is reparsed if the actual end state differs. The few
        segments that still mismatch, as in periodic text, are then reparsed sequentially.
        """
        columns = np.frombuffer(steps.tobytes().translate(self._columns), np.uint8)
        columns = columns.reshape(steps.shape)
        idle = np.full(len(continues), self._idle)
        starts = np.where(
            continues, np.roll(self._walk(columns[-WARMUP_BYTES:], idle)[0], 1), idle
        )
        ends, n_phrases = self._walk(columns, starts)

        def find_mispredicted() -> np.ndarray:
            return np.flatnonzero(continues & (starts != np.roll(ends, 1)))

        to_retry = find_mispredicted()
        starts[to_retry] = ends[to_retry - 1]
        ends[to_retry], n_phrases[to_retry] = self._walk(
            columns.take(to_retry, axis=1), starts[to_retry]
        )
        for i in find_mispredicted():
            while i < len(starts) and continues[i] and starts[i] != ends[i - 1]:
                starts[i] = ends[i - 1]
                ends[i], n_phrases[i] = self._walk_one(
                    columns[:, i].tobytes(), int(starts[i])
                )
                i += 1
        return n_phrases

    def _walk(
        self, columns: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end state and the number of new phrases for each segment in a batch."""
        n_phrases = np.zeros(len(states), np.uint16)
        for column in columns:
            states = self._table.take(states * np.intp(self._width) + column)
            n_phrases += states < self._width
        return states, n_phrases

    def _walk_one(self, columns: bytes, state: int) -> tuple[int, int]:
        table = self._table.data
        width = self._width
        n_phrases = 0
        for column in columns:
            state = table[state * width + column]
            n_phrases += state < width
        return state, n_phrases


def to_letter_segments(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return normalized texts as padded rows of `SEGMENT_BYTES` bytes, and the row count per text."""
    with_letters = pc.if_else(pc.match_substring_regex(texts, r"\pL"), texts, "")
    data, offsets = to_space_terminated_bytes(pc.utf8_lower(with_letters))
    char_classes = classify_characters(data)
    is_letter = (char_classes == LOWER) | (char_classes == UPPER)
    keep_mask = is_letter | np.roll(is_letter, 1)
    lengths = np.diff(offsets) - np.diff(
        np.searchsorted(np.flatnonzero(~keep_mask), offsets)
    )
    n_segments = -(-lengths // SEGMENT_BYTES)

    segment_lengths = np.full(n_segments.sum(), SEGMENT_BYTES, np.int16)
    segment_lengths[lengths_to_offsets(n_segments)[1:][lengths > 0] - 1] = (
        lengths[lengths > 0] - 1
    ) % SEGMENT_BYTES + 1
    segments = np.full((len(segment_lengths), SEGMENT_BYTES), PADDING, np.uint8)
    data_mask = np.arange(SEGMENT_BYTES, dtype=np.int16) < segment_lengths[:, None]
    segments[data_mask] = np.maximum(data * is_letter, SPACE)[keep_mask]
    return segments, n_segments


def _build_suffix_automaton(symbols: bytes) -> list[dict[int, int]]:
    """Return each state's transitions; paths from state 0 match exactly the input's substrings."""
    transitions = [{}]
    suffix_links = [-1]
    lengths = [0]
    last = 0

    def add_state(row: dict[int, int], link: int, length: int) -> int:
        transitions.append(row)
        suffix_links.append(link)
        lengths.append(length)
        return len(transitions) - 1

    for symbol in symbols:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if lengths[target] > lengths[state] + 1:
            clone = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions
