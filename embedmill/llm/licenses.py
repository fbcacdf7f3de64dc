"""License detection by canonical text digest, using only built-in Spark functions.

Known licenses and documents are normalized to the same canonical form (see `canonical_text`). The
SHA-256 digest of each full text is then looked up with a hash join, as are the digests of its
paragraphs, its lines, and any passage with the same prefix and length as a long license. This also
detects licenses and notices embedded in otherwise unrelated documents.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.functions.literals import typed_literal
from embedmill.llm import license_texts
from embedmill.llm.canonical_text import with_canonical_form, with_normalized_lines
from embedmill.operators.joins import lookup_join
from embedmill.sizing import broadcast_if_small, collect_if_small

LICENSE_PREFIX_CHARS = 40
MIN_PASSAGE_CHARS = 200
# Prefilter: if every long license contains one of these stems, other texts skip the passage search.
LICENSE_STEMS = ("licens", "warrant")


def scan_licenses(
    docs: DataFrame,
    known_licenses: DataFrame | None = None,
    *,
    max_long_licenses: int = 10_000,
) -> DataFrame:
    """Return one row per `doc_id` with its canonical `digest`, `license` and `notices`.

    If the full text matches a license, `license` is its name and the only entry in `notices`.
    Otherwise `license` is null and `notices` holds the sorted names of all licenses matched by a
    passage, paragraph or line. `known_licenses` has `license` and `text` columns and defaults to
    `load_builtin_licenses`. If two of its texts share a canonical form, the first name in code
    point order is used. Raises `ValueError` if it has more than `max_long_licenses` long licenses.

    Texts are never truncated. Null text is treated as empty, and text without letters or digits
    never matches. Rows with the same id (including null) are treated as one document.
    """
    known_licenses = (
        load_builtin_licenses(docs.sparkSession)
        if known_licenses is None
        else known_licenses
    )
    canonical_licenses = with_canonical_form(
        with_normalized_lines(known_licenses.select("license", "text")), "lines"
    ).filter("form != ''")
    license_digests = broadcast_if_small(
        canonical_licenses.groupBy(
            F.sha2("form", 256).alias("digest"),
            F.substring("form", 1, LICENSE_PREFIX_CHARS).alias("opening"),
            F.length("form").alias("n_letters"),
            _has_license_stem().alias("has_stem"),
        ).agg(F.min("license").alias("license"))
    )

    canonical_docs = with_canonical_form(
        with_normalized_lines(docs.select("doc_id", "text")), "lines"
    )
    paragraphs = F.when(F.contains("lines", F.lit("\n\n")), F.split("lines", "\n\n"))
    segments = F.concat(
        F.array("form"),
        _extract_candidate_passages(license_digests, max_long_licenses),
        paragraphs.otherwise(F.array()),
        F.split("lines", "\n"),
    )
    exploded = canonical_docs.select(
        "doc_id", F.posexplode_outer(segments).alias("place", "part")
    )
    segment_digests = with_canonical_form(exploded, "part").selectExpr(
        "doc_id", "place = 0 AS is_entire", "sha2(form, 256) AS digest"
    )
    joined = lookup_join(
        segment_digests, license_digests, ["digest"], salt_by=["doc_id"], how="left"
    )
    full_match = F.min(F.when(F.col("is_entire"), F.col("license")))
    all_matches = F.sort_array(F.collect_set("license"))
    return (
        joined.filter("is_entire OR license IS NOT NULL")
        .groupBy("doc_id")
        .agg(
            F.min(F.when(F.col("is_entire"), F.col("digest"))).alias("digest"),
            full_match.alias("license"),
            F.when(full_match.isNull(), all_matches)
            .otherwise(F.array(full_match))
            .alias("notices"),
        )
    )


def load_builtin_licenses(spark: SparkSession) -> DataFrame:
    """Return the built-in licenses, standard headers, one-line notices and SPDX tags."""

    def to_dataframe(entries: list[tuple[str, str]]) -> DataFrame:
        rows = [{"license": name, "text": text} for name, text in entries]
        rows_literal = typed_literal(
            rows, "array<struct<license: string, text: string>>"
        )
        return spark.range(0, 1, 1, 1).select(F.inline(rows_literal))

    def add_prefixes(df: DataFrame, prefixes: list[str]) -> DataFrame:
        exploded = df.withColumn(
            "opening", F.explode(typed_literal(prefixes, "array<string>"))
        )
        return exploded.select(
            "license", F.concat_ws(" ", "opening", "text").alias("text")
        )

    notice_names = license_texts.NOTICE_NAMES
    notices = to_dataframe(
        [(name, alias) for name, aliases in notice_names.items() for alias in aliases]
    )
    notices = add_prefixes(notices, license_texts.NOTICE_CONNECTORS)
    notices = add_prefixes(notices, license_texts.NOTICE_VERBS)
    notices = add_prefixes(notices, license_texts.NOTICE_SUBJECTS)
    spdx_tags = [(name, f"SPDX-License-Identifier: {name}") for name in notice_names]
    title_variants = [
        (name, f"{title}\n{text}")
        for name, titles, text in license_texts.LICENSE_TEXTS
        for title in ["", *titles]
    ]
    return to_dataframe(
        [*title_variants, *license_texts.iter_long_license_texts(), *spdx_tags]
    ).unionByName(notices)


def read_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Read known licenses from files named `<license>` or `<license>.txt` (the SPDX layout)."""
    license_name = F.regexp_replace("_metadata.file_name", r"\.txt$", "")
    files = spark.read.text(folder, wholetext=True)
    return files.select(license_name.alias("license"), F.col("value").alias("text"))


def _extract_candidate_passages(license_digests: DataFrame, limit: int) -> Column:
    """Return the substrings of `form` with the same prefix and length as a long license."""
    pattern = F.expr(
        f"opening || '.{{' || (n_letters - {LICENSE_PREFIX_CHARS}) || '}}' AS pattern"
    )
    long_licenses = license_digests.filter(F.col("n_letters") >= MIN_PASSAGE_CHARS)
    patterns = collect_if_small(
        long_licenses.select("opening", pattern, "has_stem").distinct(), limit
    )
    if patterns is None:
        raise ValueError(f"more than {limit} of the known licences are long")
    patterns_literal = typed_literal(
        patterns.to_pylist(), "array<struct<opening: string, pattern: string>>"
    )
    form = F.col("form")
    prefix_matches = F.filter(
        patterns_literal, lambda entry: form.contains(entry["opening"])
    )
    passages = F.transform(
        prefix_matches, lambda entry: F.regexp_extract_all(form, entry["pattern"], 0)
    )
    passes_prefilter = (
        _has_license_stem() if all(patterns["has_stem"].to_pylist()) else F.lit(True)
    )
    return F.when(passes_prefilter, F.flatten(passages)).otherwise(F.array())


def _has_license_stem() -> Column:
    return reduce(or_, map(F.col("form").contains, LICENSE_STEMS))
