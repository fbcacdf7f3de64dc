"""Rule-based text cleaning with line-level, then document-level filters (Penedo et al., 2023).

Navigation, boilerplate and badly punctuated lines are removed first. A document is then rejected
if too much of its text was removed. This keeps good articles that have a menu and footer, and drops
pages that contain little else. No shuffle is required.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from embedmill.batches import build_list_array
from embedmill.llm.arrays import lengths_to_offsets, parent_indices, concat_ranges
from embedmill.llm.texts import (
    DIGIT,
    LOWER,
    SPACE,
    UPPER,
    classify_characters,
    from_flat_bytes,
    map_texts,
    find_runs,
    to_space_terminated_bytes,
)

# Characters counted as symbols, and separators between menu links.
SYMBOLS = b"#*$%&|<>"
MENU_SEPARATOR = r"[|»«›•·]| [>/] "
# Sentence-ending punctuation in several scripts, and the quotes and brackets that may follow it.
SENTENCE_MARK = "[.!?…。！？؟।]"
SENTENCE_END = rf"""(?:{SENTENCE_MARK}|:)["'”’»)\]]*\s*$"""
# Link and button labels, matched against the whole line.
LINK_LABELS = (
    "about us",
    "back to top",
    "contact",
    "contact us",
    "home",
    "log in",
    "login",
    "menu",
    "next",
    "next page",
    "previous",
    "previous page",
    "read more",
    "search",
    "share",
    "sign in",
    "sign up",
    "skip to content",
)
# Phrases that flag a short line as web page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
RULES = ("navigation", "boilerplate", "punctuation")
PASSED = -1
FINDINGS_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, "
    + "".join(f"n_{rule}_lines bigint, " for rule in RULES)
    + "lost_chars bigint, clean_text string"
)
FAILURE_SCHEMA = "line_no bigint, rule string, line string"


@dataclass(frozen=True)
class LineRules:
    """Cleaning rules and their thresholds. Words split on ASCII whitespace, lines on line feeds.

    A line is removed by the first rule it matches; lines without words are always kept.

    - *navigation*: it is a link label, or has two or more separators and at most `menu_words` words
      per menu item.
    - *boilerplate*: it duplicates an earlier line, or contains one of `phrases` and has at most
      `notice_words` words.
    - *punctuation*: over `max_mark_percent` of its characters are non-alphanumeric, excluding a
      final sentence mark; or it has fewer than `fragment_words` words and no terminal punctuation;
      or it is longer, has no terminal punctuation and contains no sentence mark.

    Before cleaning, a document fails the base check if it has fewer than `min_words` words, or if
    over `max_repeat_percent` of its words are in duplicate n-grams of `window_words` words.
    """

    menu_words: int = 4
    notice_words: int = 30
    max_mark_percent: int = 25
    fragment_words: int = 8
    max_lost_percent: int = 50
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    link_labels: Sequence[str] = LINK_LABELS
    phrases: Sequence[str] = BOILERPLATE_PHRASES

    def inspect(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the `keep` and `FINDINGS_SCHEMA` columns for each row, including duplicates.

        A document is `kept` if it passes the base check and loses at most `max_lost_percent` of its
        non-whitespace characters; a value exactly at a threshold passes. Texts are never truncated.
        Null text is treated as empty, so it fails the base check with all counts at 0. `keep` may
        list any column, including `text`; on a name collision the result column takes precedence.
        """
        findings = _map_texts_with_aliases(docs, keep, self.examine, FINDINGS_SCHEMA)
        return findings.select(
            *_carried(keep, FINDINGS_SCHEMA), *findings.columns[len(keep) :]
        )

    def clean(self, docs: DataFrame) -> DataFrame:
        """Return the rows that pass the filters, with all columns preserved and `text` cleaned."""
        row_struct = F.struct("*").withField("text", F.lit("")).alias("row")
        accepted = self.inspect(docs.select(row_struct, "text"), keep=["row"]).filter(
            "kept"
        )
        cleaned_row = F.col("row").withField("text", F.col("clean_text"))
        return accepted.select(cleaned_row.alias("row")).select("row.*")

    def removed_lines(
        self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns with each failing line's `line_no`, `rule` and `line`.

        Line numbers are 1-based. This previews the effect of the thresholds on a corpus, so it
        includes rejected documents. Null or blank text produces no rows. `keep` behaves as in
        `inspect`.
        """
        failures = _map_texts_with_aliases(
            docs, keep, self._list_failures, f"failures array<struct<{FAILURE_SCHEMA}>>"
        )
        return failures.select(*_carried(keep, FAILURE_SCHEMA), F.inline("failures"))

    def examine(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        """Compute the `FINDINGS_SCHEMA` columns for one batch of texts."""
        lines = _Lines(texts)
        failed_rule = self._first_failed_rule(lines)
        rule_masks = [failed_rule == i for i in range(len(RULES))]
        is_removed = failed_rule != PASSED

        n_words = lines.per_text(lines.n_words)
        word_chars = lines.per_text(lines.n_chars)
        n_repeat_words = count_repeated_words(
            lines.word_codes(), n_words, self.window_words
        )
        base_failed = (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )
        lost_chars = lines.per_text(lines.n_chars * is_removed)
        is_kept = ~base_failed & (
            100 * lost_chars <= self.max_lost_percent * word_chars
        )
        n_symbols = lines.per_text(lines.count(SYMBOLS))
        n_dup_lines = lines.per_text(lines.is_repeat)
        base_metrics = [
            n_words,
            word_chars,
            n_symbols,
            n_dup_lines,
            n_repeat_words,
            base_failed,
        ]
        return [
            *base_metrics,
            is_kept,
            *map(lines.per_text, rule_masks),
            lost_chars,
            lines.joined(~is_removed),
        ]

    def _list_failures(self, texts: pa.Array) -> list[pa.Array]:
        lines = _Lines(texts)
        failed_rule = self._first_failed_rule(lines)
        is_removed = failed_rule != PASSED
        failures = {
            "line_no": lines.numbers()[is_removed],
            "rule": pa.array(RULES).take(failed_rule[is_removed]),
            "line": lines.texts.filter(is_removed),
        }
        return [
            build_list_array(
                pa.record_batch(failures).to_struct_array(), lines.per_text(is_removed)
            )
        ]

    def _first_failed_rule(self, lines: "_Lines") -> np.ndarray:
        """Return the index in `RULES` of the first rule each line fails, or `PASSED`."""
        predicates = (
            self._is_navigation,
            self._is_boilerplate,
            self._is_badly_punctuated,
        )
        rule_masks = [
            predicate(lines) & (lines.n_words > 0) for predicate in predicates
        ]
        return np.select(rule_masks, range(len(RULES)), PASSED)

    def _is_navigation(self, lines: "_Lines") -> np.ndarray:
        n_separators = pc.count_substring_regex(lines.texts, MENU_SEPARATOR).to_numpy()
        is_menu = (n_separators > 1) & (
            lines.n_words <= self.menu_words * (n_separators + 1)
        )
        return is_menu | lines.match(
            rf"(?i)^[^\pL\pN]*{_build_alternation_pattern(self.link_labels)}[^\pL\pN]*$"
        )

    def _is_boilerplate(self, lines: "_Lines") -> np.ndarray:
        is_notice = lines.match(
            f"(?i){_build_alternation_pattern(self.phrases)}",
            lines.n_words <= self.notice_words,
        )
        return lines.is_repeat | is_notice

    def _is_badly_punctuated(self, lines: "_Lines") -> np.ndarray:
        is_short = lines.n_words < self.fragment_words
        ends_sentence = lines.match(SENTENCE_END)
        is_noisy = (
            100 * (lines.n_marks() - ends_sentence)
            > self.max_mark_percent * lines.n_chars
        )
        return is_noisy | ~(ends_sentence | lines.match(SENTENCE_MARK, ~is_short))


class _Lines:
    """The flattened lines of a batch of texts, with the per-line metrics used by the rules."""

    def __init__(self, texts: pa.Array):
        line_lists = pc.split_pattern(texts, "\n")
        self.texts = line_lists.flatten()
        self._n_lines = line_lists.value_lengths().to_numpy()
        self._data, self._offsets = data, offsets = to_space_terminated_bytes(
            self.texts
        )
        self._in_word = (data != SPACE) & ((data < 0x09) | (data > 0x0D))
        _, self._word_bytes, self.n_words = find_runs(self._in_word, offsets)
        self._starts_char = self._in_word & (data & 0xC0 != 0x80)
        self.n_chars = self._per_line(self._starts_char)

    @cached_property
    def is_repeat(self) -> np.ndarray:
        """Mask of the non-blank lines that duplicate an earlier line of the same text."""
        line_codes = pc.dictionary_encode(self.texts).indices.to_numpy()
        is_repeat = self.n_words > 0
        dedup_keys = parent_indices(self._n_lines) * len(line_codes) + line_codes
        is_repeat[np.unique(dedup_keys, return_index=True)[1]] = False
        return is_repeat

    def numbers(self) -> np.ndarray:
        """Return the 1-based number of each line within its text."""
        return concat_ranges(1, self._n_lines)

    def count(self, characters: bytes) -> np.ndarray:
        """Count occurrences of the given ASCII characters in each line."""
        lookup_table = bytes(byte in characters for byte in range(256))
        return self._per_line(
            np.frombuffer(self._data.tobytes().translate(lookup_table), bool)
        )

    def n_marks(self) -> np.ndarray:
        """Count the characters in each line that are neither alphanumeric nor whitespace."""
        char_classes = classify_characters(self._data)
        is_alnum_or_space = (
            (char_classes == LOWER)
            | (char_classes == UPPER)
            | (char_classes == DIGIT)
            | (char_classes == SPACE)
        )
        return self._per_line(self._starts_char & ~is_alnum_or_space)

    def match(self, pattern: str, mask: np.ndarray | None = None) -> np.ndarray:
        """Return whether each line contains a regex match; lines excluded by `mask` are false."""
        texts = self.texts if mask is None else pc.if_else(mask, self.texts, None)
        return pc.match_substring_regex(texts, pattern).fill_null(False).to_numpy(False)

    def word_codes(self) -> np.ndarray:
        """Dictionary-encode the words in order, so that equal words get the same code."""
        offsets = lengths_to_offsets(self._word_bytes)
        words = from_flat_bytes(self._data[self._in_word], offsets, pa.large_binary())
        return pc.dictionary_encode(words).indices.to_numpy()

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-line values for each text; even an empty text has one line."""
        return np.add.reduceat(
            values, lengths_to_offsets(self._n_lines)[:-1], dtype=np.int64
        )

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the lines selected by `mask`."""
        return pc.binary_join(
            build_list_array(self.texts.filter(mask), self.per_text(mask)), "\n"
        )

    def _per_line(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(byte_mask, self._offsets[:-1], dtype=np.int64)


def count_repeated_words(
    word_codes: np.ndarray, n_words: np.ndarray, ngram_size: int
) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text.

    Uses partition refinement: n-grams start in one group per text, and groups are split on one more
    word per iteration. Singleton groups are pruned, so no n-gram is hashed and typical text runs
    out of candidates within a few iterations.
    """
    text_indices = parent_indices(n_words)
    starts = np.flatnonzero(
        np.arange(len(word_codes)) + ngram_size
        <= lengths_to_offsets(n_words)[1:][text_indices]
    )
    group_ids = text_indices[starts]
    for offset in range(ngram_size):
        keys = pa.array(
            group_ids.astype(np.int64) * len(word_codes) + word_codes[starts + offset]
        )
        group_ids = pc.dictionary_encode(keys).indices.to_numpy()
        is_duplicate = np.bincount(group_ids)[group_ids] > 1
        starts = starts[is_duplicate]
        group_ids = group_ids[is_duplicate]
    newly_covered = np.minimum(np.diff(starts, append=len(word_codes)), ngram_size)
    return np.bincount(text_indices[starts], newly_covered, len(n_words)).astype(
        np.int64
    )


def _map_texts_with_aliases(
    docs: DataFrame, keep: Sequence[str], batch_fn: Callable, result_schema: str
) -> DataFrame:
    """Call `map_texts` with the `keep` columns aliased by position to avoid name collisions."""
    aliases = [f"_{i}" for i in range(len(keep))]
    return map_texts(
        docs.select(*keep, "text").toDF(*aliases, "text"),
        batch_fn,
        result_schema,
        keep=aliases,
    )


def _carried(keep: Sequence[str], result_schema: str) -> list[Column]:
    """Restore the column names aliased by `_map_texts_with_aliases`, omitting any that collide."""
    result_names = StructType.fromDDL(result_schema).names
    return [
        F.col(f"_{i}").alias(name)
        for i, name in enumerate(keep)
        if name.lower() not in result_names
    ]


def _build_alternation_pattern(phrases: Sequence[str]) -> str:
    """Return a regex matching any of the literal phrases; it never matches if there are none."""
    return (
        "(?:" + "|".join([r"[^\s\S]", *(rf"\Q{phrase}\E" for phrase in phrases)]) + ")"
    )
