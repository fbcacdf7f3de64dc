"""Tests for line-level text cleaning. All pages and low-quality samples are synthetic."""

import random
import re
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from embedmill.llm.line_rules import (
    BOILERPLATE_PHRASES,
    FINDINGS_SCHEMA,
    LINK_LABELS,
    RULES,
    LineRules,
)
from embedmill.llm.queries import quality_rule_findings
from tests.llm.inputs import EDGE_CASE_TEXTS, collect_by_id, make_documents, random_text

FINDING_COLUMNS = [column.split()[0] for column in FINDINGS_SCHEMA.split(", ")]
ARTICLE = (
    f"{random_text(random.Random(0), 30)}.\n\n{random_text(random.Random(1), 30)}?"
)


def apply_rules(texts, rules=LineRules()):
    return pa.table(
        rules.examine(pa.array(texts, pa.string())), FINDING_COLUMNS
    ).to_pylist()


def plain_base(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def reference_matching_rule(line, previous_lines):
    """Return the name of the first rule that removes the line, or None if it is kept."""
    words = re.findall(r"[^\x20\x09-\x0D]+", line)
    if not words:
        return None
    n_separators = len(re.findall("[|»«›•·]| [>/] ", line))
    is_menu = n_separators > 1 and len(words) <= 4 * (n_separators + 1)
    if is_menu or re.sub(r"^[\W_]+|[\W_]+$", "", line.lower()) in LINK_LABELS:
        return "navigation"
    has_boilerplate = any(phrase in line.lower() for phrase in BOILERPLATE_PHRASES)
    if line in previous_lines or (has_boilerplate and len(words) <= 30):
        return "boilerplate"
    chars = "".join(words)
    terminators = ".!?…。！？؟।"
    n_symbols = sum(
        unicodedata.category(c)[0] not in "LMN" and not c.isspace() for c in chars
    )
    is_terminated = (
        line.rstrip(" \t\r\f").rstrip("\"'”’»)]").endswith((*terminators, ":"))
    )
    has_sentence = is_terminated or (
        len(words) >= 8 and any(mark in line for mark in terminators)
    )
    return (
        None
        if has_sentence and 4 * (n_symbols - is_terminated) <= len(chars)
        else "punctuation"
    )


def reference_failures(text):
    lines = text.split("\n")
    results = (
        (n + 1, reference_matching_rule(line, lines[:n]), line)
        for n, line in enumerate(lines)
    )
    return [result for result in results if result[1]]


def plain_cleaning(text):
    """Return the expected `(kept, clean_text)` pair for a document."""
    removed_lines = {
        line_number: line for line_number, _, line in reference_failures(text)
    }
    _, word_chars, *_, base_failed = plain_base(text)
    removed_chars = plain_base(" ".join(removed_lines.values()))[1]
    remaining_lines = (
        line
        for line_number, line in enumerate(text.split("\n"), 1)
        if line_number not in removed_lines
    )
    return not base_failed and 2 * removed_chars <= word_chars, "\n".join(
        remaining_lines
    )


TEXT_FRAGMENTS = [
    "a ",
    "a ",
    "a ",
    "é b ",
    "\n",
    "\r",
    "\t",
    "#<",
    "\x85",
    "😀",
    "a a a a a a a b\n",
]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_base_metrics_match_reference(texts):
    assert [tuple(row.values())[:6] for row in apply_rules(texts)] == list(
        map(plain_base, texts)
    )


PAGE_FRAGMENTS = [
    *TEXT_FRAGMENTS,
    *"\n\n\n.:。»_7",
    " | ",
    " > ",
    "Home",
    "Terms of Use",
    ARTICLE,
]


@given(
    st.lists(
        st.lists(st.sampled_from(PAGE_FRAGMENTS), max_size=30).map("".join), min_size=1
    )
)
@settings(deadline=None, database=None, derandomize=True, max_examples=300)
def test_kept_flag_and_clean_text_match_reference(texts):
    actual = [(row["kept"], row["clean_text"]) for row in apply_rules(texts)]
    assert actual == list(map(plain_cleaning, texts))


def test_removed_lines_reports_matching_rule(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        ARTICLE,
        *[f"Menu\n{ARTICLE}\n\nPrivacy policy\n* * *"] * 2,
    ]
    expected = [
        (doc_id, *line)
        for doc_id, text in enumerate(texts)
        for line in reference_failures(text or "")
    ]
    docs = make_documents(spark, texts, rule=texts, failures=texts)
    assert sorted(map(tuple, LineRules().removed_lines(docs).collect())) == expected
    assert [line[1:3] for line in expected[-3:]] == list(zip([1, 6, 7], RULES))
    for clean_texts in ([], [ARTICLE]):
        assert LineRules().removed_lines(make_documents(spark, clean_texts)).isEmpty()


@pytest.mark.parametrize(
    "line, rule",
    [
        ("Home | World news | Sport | Contact us", "navigation"),
        ("Shop > Garden > Hoses.", "navigation"),
        ("  « Previous page", "navigation"),
        ("This site uses cookies to serve you better.", "boilerplate"),
        ("© 2020 Made-up Press. ALL RIGHTS RESERVED.", "boilerplate"),
        (ARTICLE.partition("\n")[0], "boilerplate"),
        ("buy$$$ now*** and%%% save.", "punctuation"),
        ("Posted in gardening", "punctuation"),
        ("hose hoses garden hose cheap hose best hose green hose", "punctuation"),
        ("* * *", "punctuation"),
        ("No.", None),
        ('She said "they had all gone home."\r', None),
        ("They needed three things:", None),
        ("これは文です。", None),
        (
            "The sign | means or in one place and a pipe | in another, so read with care.",
            None,
        ),
        ("A paragraph may end. Its last sentence can still be cut in the", None),
        (" \t", None),
    ],
)
def test_line_is_removed_by_first_matching_rule(line, rule):
    (result,) = apply_rules([f"{ARTICLE}\n{line}\nThe end came."])
    assert [result[f"n_{name}_lines"] for name in RULES] == [
        name == rule for name in RULES
    ]
    assert result["clean_text"] == "\n".join(
        [ARTICLE, *[line] * (rule is None), "The end came."]
    )
    assert result["lost_chars"] == (len("".join(line.split())) if rule else 0)


def test_drops_document_when_removed_chars_exceed_limit():
    n_chars = len("".join(ARTICLE.split()))
    results = apply_rules([f"{ARTICLE}\n{'#' * n}" for n in (n_chars, n_chars + 1)])
    assert [(row["base_failed"], row["kept"]) for row in results] == [
        (False, True),
        (False, False),
    ]


def test_link_labels_and_phrases_are_configurable():
    rules = LineRules(link_labels=(), phrases=("a (b",))
    (result,) = apply_rules(["Home.\nWe use cookies.\nIt has a (b in it."], rules)
    assert result["clean_text"] == "Home.\nWe use cookies."


def test_inspect_handles_edge_case_and_duplicate_rows(spark):
    texts = [*EDGE_CASE_TEXTS, ARTICLE, ARTICLE]
    findings_df = LineRules().inspect(
        make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None])
    )
    rows = findings_df.collect()
    assert [row[1:7] for row in rows] == [plain_base(text or "") for text in texts]
    assert [row.kept for row in rows] == [False] * len(EDGE_CASE_TEXTS) + [True, True]


def test_clean_preserves_columns_with_conflicting_names(spark):
    texts = [f"Menu\n{ARTICLE}\nPrivacy policy", "Too short.", None]
    docs = make_documents(
        spark, texts, kept=["a", "b", "c"], clean_text=["d", "e", "f"]
    )
    (row,) = LineRules().clean(docs).collect()
    assert row.asDict() == {**docs.first().asDict(), "text": ARTICLE}
    assert LineRules().clean(docs.limit(0)).columns == docs.columns
    assert LineRules().clean(docs.limit(0)).isEmpty()


def test_passthrough_columns_can_include_text_and_previous_findings(spark):
    docs = spark.createDataFrame(
        [("Home\nFine.", 1, 2, 3)], ["text", "kept", "rule", "failures"]
    )
    findings_df = (
        LineRules().inspect(docs, docs.columns).select(*docs.columns, "clean_text")
    )
    assert findings_df.collect() == [("Home\nFine.", False, 2, 3, "Fine.")]
    removed_df = (
        LineRules().removed_lines(docs, docs.columns).select(*docs.columns, "line")
    )
    assert removed_df.collect() == [("Home\nFine.", 1, "navigation", 3, "Home")]


def test_query_keeps_high_quality_and_rejects_low_quality_documents(
    spark, sample_tables, run_sql
):
    findings_by_id = collect_by_id(quality_rule_findings(spark, sample_tables))
    confusion_matrix = Counter()
    for doc in run_sql("FROM documents LEFT JOIN labels USING (doc_id)").to_pylist():
        row = findings_by_id[doc["doc_id"]]
        assert (
            row[1:7] == plain_base(doc["text"])
            and row.kept == plain_cleaning(doc["text"])[0]
        )
        confusion_matrix[doc["quality"], row.kept] += not row.base_failed
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
