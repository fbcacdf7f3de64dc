"""Tests for the corpus pipeline. The toxic and junk texts are synthetic test data."""

import random
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from embedmill.llm import queries
from embedmill.llm.tables import SCHEMAS, load
from embedmill.scratch import stage
from embedmill.sources.tables import table_path
from tests.doubles import collect_tuples
from tests.llm.inputs import make_documents, labels, random_text
from tests.llm.test_toxicity import text_of


def collect_doc_ids(docs):
    return [
        doc_id for (doc_id,) in collect_tuples(docs, "doc_id") if doc_id is not None
    ]


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    long_text = random_text(random.Random(0), 100_000)
    texts = {doc_id: text_of(doc_id) for doc_id in range(300)}
    texts |= {
        300: long_text,
        301: f"{long_text} tie",
        302: texts[1],
        303: texts[1].upper(),
    }
    texts |= {304: None, 305: "", 306: "12 34", 307: "これは知らない文字です"}
    ids = [*texts, 2, None]
    all_texts = [*texts.values(), texts[2], texts[3]]
    sources = [["a", "b", "c", None][(doc_id or 0) % 4] for doc_id in ids]
    langs = ["xx" if (doc_id or 0) < 200 else None for doc_id in ids]
    docs = make_documents(spark, all_texts, ids, source=sources, lang=langs)
    labels_df = labels(spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)])
    labels_df.withColumnRenamed("label", "toxic").write.parquet(
        table_path(str(tmp_path), "labels")
    )

    results = [docs]
    for _, stage_fn in corpus_pipeline.STAGES:
        results.append(stage(stage_fn(spark, results[-1], str(tmp_path))))
    _, known_lang_df, non_toxic_df, deduped_df, mixed_df, encoded_df = results
    assert all(result.columns == docs.columns for result in results[:-1])
    assert collect_doc_ids(known_lang_df) == sorted([*range(304), 2])
    assert collect_doc_ids(non_toxic_df) == [
        n for n in collect_doc_ids(known_lang_df) if n % 5 or n == 300
    ]
    assert collect_doc_ids(deduped_df) == sorted(
        {n for n in collect_doc_ids(non_toxic_df) if n <= 300}
    )
    assert deduped_df.filter("doc_id IS NULL").count() == 1
    assert set(collect_doc_ids(mixed_df)) < set(collect_doc_ids(deduped_df))
    assert len(set(collect_doc_ids(mixed_df))) < len(collect_doc_ids(mixed_df)) - 1
    assert (
        collect_doc_ids(encoded_df) == collect_doc_ids(mixed_df)
        and encoded_df.filter("NOT round_trip").isEmpty()
    )


@pytest.fixture
def odd_docs(spark):
    """Return edge-case documents: a duplicate row, a very long text and a null in each column."""
    long_text = random_text(random.Random(0), 50_000)
    texts = [text_of(seed) for seed in range(1, 4)]
    return make_documents(
        spark,
        [texts[0], texts[0], long_text, None, "", *texts[1:]],
        [1, 1, 2, 3, 4, 5, None],
        lang=["xx"] * 5 + [None, "xx"],
        source=["a"] * 6 + [None],
    )


def test_language_stage_fills_missing_languages_and_keeps_duplicates(spark, odd_docs):
    filtered_df = corpus_pipeline.keep_known_languages(spark, odd_docs, "")
    assert collect_tuples(filtered_df, "doc_id", "lang") == [
        (n, "xx") for n in (None, 1, 1, 2, 5)
    ]


def test_language_stage_warns_and_keeps_all_rows_without_language_labels(
    spark, odd_docs, caplog
):
    unlabeled_df = odd_docs.withColumn("lang", F.lit(None).cast("string"))
    assert collect_tuples(
        corpus_pipeline.keep_known_languages(spark, unlabeled_df, "")
    ) == collect_tuples(unlabeled_df)
    assert "no document has a language" in caplog.text


@pytest.mark.parametrize("known", [[], [(1, 0), (2, None), (99, 1)]])
def test_toxicity_stage_keeps_all_rows_without_toxic_examples(
    spark, odd_docs, tmp_path, known
):
    labels_df = labels(spark, known).withColumnRenamed("label", "toxic")
    labels_df.write.parquet(table_path(str(tmp_path), "labels"))
    assert collect_tuples(
        corpus_pipeline.drop_toxic(spark, odd_docs, str(tmp_path))
    ) == collect_tuples(odd_docs)


def test_deduplication_stage_drops_only_the_duplicate_row(spark, odd_docs):
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, odd_docs, "")
    assert collect_tuples(deduped_df) == collect_tuples(odd_docs.distinct())


def test_mixing_stage_preserves_rows_and_samples_duplicates_equally(spark, odd_docs):
    mixed_counts = Counter(
        collect_tuples(corpus_pipeline.mix_sources(spark, odd_docs, ""))
    )
    input_counts = Counter(collect_tuples(odd_docs))
    assert set(mixed_counts) <= set(input_counts)
    assert all(
        mixed_counts[row] in range(0, 3 * n + 1, n) for row, n in input_counts.items()
    )
    assert mixed_counts[collect_tuples(odd_docs.filter("source IS NULL"))[0]] == 3


def test_tokenization_stage_encodes_every_row(spark, odd_docs):
    rows = (
        corpus_pipeline.encode_pieces(spark, odd_docs, "").orderBy("doc_id").collect()
    )
    assert [len(row.ids) > 0 for row in rows] == [True] * 4 + [False, False, True]
    assert rows[1] == rows[2] and all(row.round_trip for row in rows)


def test_pipeline_and_queries_import_without_tokenizer_packages():
    block_imports = (
        "import sys; sys.modules.update(sentencepiece=None, tokenizers=None)"
    )
    script = f"{block_imports}; import corpus_pipeline, embedmill.llm.queries"
    root = Path(corpus_pipeline.__file__).parent
    subprocess.run([sys.executable, "-c", script], cwd=root, check=True)


def test_empty_tables_produce_no_tokens(spark, tmp_path):
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(table_path(str(tmp_path), name))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.fixture(scope="module")
def misleading_tables(spark, sample_tables, tmp_path_factory):
    """Write repartitioned sample tables with wrong held-out labels and all sources replaced."""
    tables_dir = str(tmp_path_factory.mktemp("misleading"))
    held_out = "crc32(string(doc_id)) % 5 = 0"
    overrides = {
        "documents": {"lang": f"IF({held_out}, 'xx', lang)", "source": "'other'"},
        "labels": {
            name: f"IF({held_out}, 1 - {name}, {name})" for name in ("quality", "toxic")
        },
    }
    for table, columns in overrides.items():
        df = load(spark, sample_tables, table).repartition(2)
        df = df.withColumns({name: F.expr(expr) for name, expr in columns.items()})
        df.write.parquet(table_path(tables_dir, table))
    return tables_dir


@pytest.mark.parametrize(
    "query",
    [queries.quality_scores, queries.document_languages, queries.toxicity_scores],
)
def test_scores_are_independent_of_held_out_labels_sources_and_partitioning(
    spark, sample_tables, misleading_tables, query
):
    baseline, perturbed = (
        collect_tuples(query(spark, tables))
        for tables in (sample_tables, misleading_tables)
    )
    assert baseline == perturbed
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 5 == 0) for row in baseline
    )
