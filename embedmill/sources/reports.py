"""Read and write run reports: JSON objects with a summary and the successful and failed chunks.

A report is always a single file, regardless of size. Its entries are serialized and sorted in
parallel as fragments of bounded size, so the writer task only has to stream them to the file.
Large reports are also read in parallel (see `json_pieces`).
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embedmill.batches import add_columns, build_list_array, split_by_column
from embedmill.functions.clock import format_utc_iso
from embedmill.functions.names import report_name, parse_report_path
from embedmill.operators.ledger import summarize_runs
from embedmill.scratch import materialize, create_scratch_folder, stage
from embedmill.sizing import broadcast_if_small
from embedmill.sources import blocks
from embedmill.sources.files import Files, list_files, with_file_content
from embedmill.sources.json_pieces import CONTINUATION_KEY, read_json_pieces

HEADER_FIELDS = ("timestamp", "embedding_dimension", "summary")
LIST_FIELDS = ("successful_chunks", "failed_chunks")
ENTRY_SEPARATOR = ",\n    "
# Section 0 of a report is its header; the other sections are its `LIST_FIELDS`.
LINE_SORT_COLUMNS = ("run", "section", "unplaced", "chunk_start", "outcome_id")

# A failed chunk's start is a number, or a string such as "unknown_3" if the worker was lost.
ENTRY_SCHEMA = (
    "struct<rows: bigint, chunk_start: variant, filename: string, error: string>"
)
REPORT_FIELDS = (
    "timestamp: string, embedding_dimension: int, "
    "summary: struct<successful_chunks: bigint, failed_chunks: bigint, "
    "total_rows_processed: bigint>, "
    f"successful_chunks: array<{ENTRY_SCHEMA}>, failed_chunks: array<{ENTRY_SCHEMA}>, "
    f"{CONTINUATION_KEY}: array<{ENTRY_SCHEMA}>"
)
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def list_report_files(spark: SparkSession, *paths: str) -> DataFrame:
    """List report files as `file_path`, `modified_at` and `n_bytes`, without reading them."""
    listing_df = list_files(spark, *paths).filter(
        F.col("file_name").startswith("progress_report_")
    )
    return listing_df.drop("file_name")


def filter_report_files(files_df: DataFrame) -> DataFrame:
    """Keep the files that match the report naming pattern, adding their `folder` and `dim`."""
    return files_df.withColumns(parse_report_path()).filter("dim IS NOT NULL")


def parse_reports(files_df: DataFrame) -> DataFrame:
    """Parse reports from an inline `body` column, or from files of `n_bytes` at `file_path`.

    Returns one row per report `piece`, the first being 0, with `body` and `n_bytes` dropped. The
    `report` column has `REPORT_FIELDS` with that piece's slice of the `LIST_FIELDS`, and `skipped`
    counts their entries in preceding pieces. `report` is null in every piece unless the document is
    a single JSON object. Reports larger than a block are split across tasks and use the same parser.
    """
    has_body = "body" in files_df.columns
    is_large = (
        F.octet_length("body") if has_body else F.col("n_bytes")
    ) > blocks.BLOCK_BYTES
    small_df = files_df.filter(~is_large.eqNullSafe(True))
    large_df = files_df.filter(is_large)
    if not has_body:
        small_df = with_file_content(small_df).selectExpr(
            "* EXCEPT (content)", "string(content) AS body"
        )
    zero_offsets = F.struct(*(F.lit(0).alias(name) for name in LIST_FIELDS))
    parsed_df = _parse_body(small_df).withColumns(
        {"piece": F.lit(0), "skipped": zero_offsets}
    )
    if not large_df.isEmpty():
        listing_df = (
            _spill_to_files(large_df)
            if has_body
            else large_df.selectExpr("struct(*) AS row", "*")
        )
        pieces_df = read_json_pieces(listing_df).select("row.*", "piece", "body")
        pieces_df = pieces_df.withColumn("keys", F.json_object_keys("body"))
        parsed_df = parsed_df.unionByName(
            _merge_piece_metadata(stage(_parse_body(pieces_df)))
        )
    return parsed_df.drop("n_bytes")


def _parse_body(files_df: DataFrame) -> DataFrame:
    """Replace `body` with `report`, which is null unless the body is exactly one JSON object."""
    # Spark's JSON readers ignore content after the first value. Wrapping in an array rejects it.
    wrapped = F.concat(F.lit("["), "body", F.lit(",{}]"))
    # The variant parser fails on duplicate keys and on any single entry over 128 MiB. In those
    # cases, fall back to `from_json` and apply the same lenient casts to its values.
    values = F.try_variant_get(
        F.try_parse_json(wrapped), "$", f"array<struct<{REPORT_FIELDS}>>"
    )
    variant_fields = re.sub(r"\b(string|int|bigint)\b", "variant", REPORT_FIELDS)
    fallback = F.from_json(
        "body", f"struct<{variant_fields}, broken: string>", STRICT_JSON_OPTIONS
    )
    needs_fallback = F.isnull("values") & (F.json_array_length(wrapped) == 2)
    parsed_df = files_df.withColumn("values", values).withColumn(
        "plain", F.when(needs_fallback, fallback)
    )
    typed_fallback = (
        F.col("plain").dropFields("broken").try_cast(f"struct<{REPORT_FIELDS}>")
    )
    report = F.when(F.size("values") == 2, F.col("values")[0]).when(
        F.isnull("plain.broken"), typed_fallback
    )
    # Explode to block predicate pushdown, which would make later filters parse each body again.
    return parsed_df.withColumn("report", F.explode(F.array(report))).drop(
        "body", "values", "plain"
    )


def _spill_to_files(files_df: DataFrame) -> DataFrame:
    """Write each `body` to a scratch file and return the listing, with other columns in `row`."""
    folder = create_scratch_folder(files_df.sparkSession)

    def write_body(batch: pa.RecordBatch) -> list[list]:
        path = f"{folder}/{uuid4().hex}"
        body = batch["body"][0].as_buffer()
        Files().write(path, body)
        return [[path], [len(body)]]

    bodies_df = files_df.selectExpr("struct(* EXCEPT (body)) AS row", "body")
    options = {"consumes": ["body"], "batch_rows": lambda _: 1}
    return materialize(
        add_columns(
            bodies_df, write_body, "file_path string, n_bytes bigint", **options
        )
    )


def _merge_piece_metadata(pieces_df: DataFrame) -> DataFrame:
    """Add report-level headers and list offsets to each piece, windowing over metadata only."""
    window = Window.partitionBy("file_path").orderBy("piece")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    unbounded = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    open_list_key = F.nullif(
        F.try_element_at("keys", F.lit(-1)), F.lit(CONTINUATION_KEY)
    )
    sizes = [
        F.array_size(f"report.{name}").alias(name)
        for name in (*LIST_FIELDS, CONTINUATION_KEY)
    ]
    # For a duplicate key, the list starts in the last piece that contains the key.
    start_pieces = [
        F.max(F.when(F.array_contains("keys", name), F.col("piece")))
        .over(unbounded)
        .alias(name)
        for name in LIST_FIELDS
    ]
    metadata_df = pieces_df.select(
        "file_path",
        "piece",
        F.struct(*sizes).alias("sizes"),
        F.struct(*start_pieces).alias("begun"),
        F.last(open_list_key, ignorenulls=True).over(preceding).alias("continues"),
        F.every(F.isnotnull("report")).over(unbounded).alias("is_whole"),
        *(
            F.last(f"report.{name}", ignorenulls=True).over(unbounded).alias(name)
            for name in HEADER_FIELDS
        ),
    )

    def build_slice_sql(name: str, struct_col: str) -> str:
        return f"""CASE WHEN piece = begun.{name} THEN {struct_col}.{name}
                        WHEN piece > begun.{name} AND continues = '{name}'
                        THEN {struct_col}.{CONTINUATION_KEY} END"""

    counts = (
        F.sum(F.expr(build_slice_sql(name, "sizes"))).over(preceding)
        for name in LIST_FIELDS
    )
    offsets = (
        F.coalesce(n, F.lit(0)).cast("int").alias(name)
        for name, n in zip(LIST_FIELDS, counts)
    )
    metadata_df = broadcast_if_small(
        metadata_df.withColumn("skipped", F.struct(*offsets))
    )
    lists_sql = ", ".join(
        f"{build_slice_sql(name, 'report')} AS {name}" for name in LIST_FIELDS
    )
    report_sql = f"IF(is_whole, struct({', '.join(HEADER_FIELDS)}, {lists_sql}, NULL AS {CONTINUATION_KEY}), NULL)"
    joined_df = pieces_df.join(metadata_df, ["file_path", "piece"]).withColumn(
        "report", F.expr(report_sql)
    )
    return joined_df.select(*pieces_df.drop("keys").columns, "skipped")


def write_reports(outcomes_df: DataFrame, run_key: Sequence[str] = ()) -> DataFrame:
    """Write one report per `folder` and `dim` from deduplicated outcomes; return the summaries.

    `folder` must be a fully qualified path. `run_key` lists extra columns that identify the run.
    """
    group_cols = [*run_key, "folder", "dim"]
    summaries_df = materialize(
        summarize_runs(outcomes_df, group_cols).withColumn("report_name", report_name())
    )
    run = F.to_json(F.struct(*group_cols)).alias("run")
    header = F.struct(
        format_utc_iso("finished_at").alias("timestamp"),
        F.col("dim").alias("embedding_dimension"),
        F.struct(*LIST_FIELDS, "total_rows_processed").alias("summary"),
    )
    headers_df = summaries_df.select(
        run,
        F.lit(0).alias("section"),
        F.concat_ws("/", "folder", "report_name").alias("file_path"),
        F.to_json(header, {"pretty": "true"}).alias("text"),
    )
    succeeded = F.expr(
        "struct(success, n_rows AS rows, chunk_start, file_name AS filename)"
    )
    failed = F.expr("struct(success, 0L AS rows, chunk_start, error)")
    succeeded, failed = (
        F.to_json(entry, {"ignoreNullFields": "false"}) for entry in (succeeded, failed)
    )
    entries_df = outcomes_df.select(
        run,
        F.expr("IF(success, 1, 2) AS section"),
        F.isnull("chunk_start").alias("unplaced"),
        "chunk_start",
        "outcome_id",
        F.when(F.col("success"), succeeded).otherwise(failed).alias("text"),
    )
    lines_df = entries_df.unionByName(headers_df, allowMissingColumns=True).orderBy(
        *LINE_SORT_COLUMNS
    )
    fragments_df = lines_df.mapInArrow(_concat_section_lines, lines_df.schema)
    partitioned_df = fragments_df.repartition("run").sortWithinPartitions(
        *LINE_SORT_COLUMNS
    )
    materialize(partitioned_df.mapInArrow(_stream_reports, "file_path string"))
    return summaries_df


def _concat_section_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Concatenate each section's sorted lines within a batch, keeping the first line's sort key."""
    for batch in filter(len, batches):
        runs = (lines for _, lines in split_by_column(batch, "run"))
        sections = [
            lines for run in runs for _, lines in split_by_column(run, "section")
        ]
        texts = pc.binary_join(
            build_list_array(batch["text"], list(map(len, sections))), ENTRY_SEPARATOR
        )
        first_rows = pa.concat_batches([lines[:1] for lines in sections])
        yield first_rows.set_column(batch.schema.get_field_index("text"), "text", texts)


def _stream_reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs = Files()
    fragments = (row for batch in batches for row in batch.to_pylist())
    for _, run_fragments in groupby(fragments, itemgetter("run")):
        header = next(run_fragments)
        fs.write_pieces(
            header["file_path"],
            map(str.encode, _render_report(header["text"], run_fragments)),
        )
        yield pa.record_batch({"file_path": [header["file_path"]]})


def _render_report(header: str, fragments: Iterable[dict]) -> Iterator[str]:
    """Yield a report's JSON text by appending the chunk lists to the `header` object."""
    yield header.removesuffix("}").rstrip()
    fragments = chain(fragments, [{"section": None}])
    fragment = next(fragments)
    for section, name in enumerate(LIST_FIELDS, 1):
        yield f',\n  "{name}" : ['
        separator = ENTRY_SEPARATOR.lstrip(",")
        while fragment["section"] == section:
            yield separator + fragment["text"]
            separator = ENTRY_SEPARATOR
            fragment = next(fragments)
        yield "\n  ]"
    yield "\n}\n"
