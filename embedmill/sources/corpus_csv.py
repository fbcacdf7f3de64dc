"""The corpus as CSV: a header `_id,title,text`, RFC 4180 quoting, and no position column."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.batches import add_columns
from embedmill.operators.ordering import Ranking, add_row_numbers
from embedmill.scratch import materialize, create_scratch_folder
from embedmill.sizing import broadcast_if_small
from embedmill.sources.csv_pieces import read_pieces, scan_records
from embedmill.sources.files import Files, list_files
from embedmill.sources.tables import CORPUS_FIELDS

# By default Spark escapes quotes with a backslash, trims spaces and drops quoted NUL characters.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Possessive quantifiers never backtrack, so matching is linear and avoids stack overflows.
FIELD_PATTERN = r'("(?:[^"]++|"")*+"|(?:[^",\r\n]++|\r(?!\n))*+)'
LINE_PATTERN = r'(?:"[^"]*+"?|[^"\r\n]++|\r(?!\n))++'
VALID_QUOTING_PATTERN = rf"\A{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+\z"
THREE_FIELDS_PATTERN = rf"\A{FIELD_PATTERN},{FIELD_PATTERN},{FIELD_PATTERN}\z"
HEADER_PATTERN = (
    r"\A" + ",".join(f'(?:{name}|"{name}")' for name in CORPUS_FIELDS) + r"\z"
)
HEADER_LINE = ",".join(CORPUS_FIELDS)
# In priority order: a file with multiple errors is rejected with the first matching reason.
REJECTION_REASONS = ["empty", "wrong_header", "broken_quoting", "wrong_field_count"]
COMPRESSED_SUFFIX_PATTERN = r"\.(bz2|gz|lz4|zst)\z"
BYTE_ORDER_MARK = "\ufeff"


def write_corpus_csv(sorted_df: DataFrame, folder: str) -> None:
    """Write rows already sorted by position to a new folder; file names preserve that order."""
    writer = sorted_df.select(*CORPUS_FIELDS).write.options(**CSV_OPTIONS)
    writer.csv(folder, lineSep="\n", emptyValue="")


def list_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Return a listing (see `blocks`) for a file, folder or glob, preserving file name order.

    If any file is compressed, all files are first extracted to scratch files, each by one task.
    """
    files_df = spark.read.format("binaryFile").load(path)
    listing = files_df.selectExpr("path AS file_path", "length AS n_bytes")
    if listing.filter(F.col("file_path").rlike(COMPRESSED_SUFFIX_PATTERN)).isEmpty():
        return listing
    folder = create_scratch_folder(spark)

    def decompress(batch: pa.RecordBatch) -> list[list]:
        files = Files()
        scratch_path = f"{folder}/{batch['number'][0].as_py():012d}"
        files.write_pieces(scratch_path, files.unpacked(batch["packed"][0].as_py()))
        return [[scratch_path], [files.read(scratch_path, 0)[1]]]

    source_paths = add_row_numbers(
        files_df.selectExpr("path AS packed"), ["packed"], "number"
    )
    options = {"consumes": source_paths.columns, "batch_rows": lambda _: 1}
    return materialize(
        add_columns(
            source_paths, decompress, "file_path string, n_bytes bigint", **options
        )
    )


def read_corpus_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files of any size using the `csv_syntax` rules; `pos` numbers the records in order.

    Empty fields are null. The read fails on an unexpected header, a record without exactly three
    fields, or an unclosed quote.
    """
    first_field, *other_fields = CORPUS_FIELDS
    matches_header = (
        F.concat_ws(",", F.ltrim(first_field, F.lit(BYTE_ORDER_MARK)), *other_fields)
        == HEADER_LINE
    )
    is_valid = F.expr("n_fields = 3 AND NOT ends_in_quoting") & (
        F.isnotnull("pos") | matches_header
    )
    error_message = F.expr(
        "'malformed CSV: ' || coalesce('the record at position ' || pos, 'a header')"
    )
    is_data_row = F.when(is_valid, F.isnotnull("pos")).otherwise(
        F.raise_error(error_message)
    )
    return (
        scan_records(list_csv_files(spark, path))
        .filter(is_data_row)
        .select("pos", *CORPUS_FIELDS)
    )


def read_corpus_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's `.csv` files, valid or not, as rows of `file_name`, `piece` and `content`."""
    listing = list_files(spark, folder).filter(F.col("file_name").endswith(".csv"))
    pieces = read_pieces(listing.drop("modified_at"), f"{HEADER_LINE}\n")
    return pieces.selectExpr("file_name", "piece", "string(content) AS content")


def validate_corpus_files(files_df: DataFrame) -> DataFrame:
    """Split `content` into `lines`, adding `n_lines` and a rejection `reason` if it is malformed.

    Spark's CSV reader would silently repair bad quoting, shifting all subsequent positions. A file
    may span multiple rows, ordered by a `piece` column.
    """
    lines = F.col("lines")
    reason = (
        F.when(F.size(lines) == 0, "empty")
        .when(~lines[0].rlike(HEADER_PATTERN), "wrong_header")
        .when(F.forall(lines, lambda line: line.rlike(THREE_FIELDS_PATTERN)), None)
        .when(
            F.forall(lines, lambda line: line.rlike(VALID_QUOTING_PATTERN)),
            "wrong_field_count",
        )
        .otherwise("broken_quoting")
    )
    lines_df = files_df.select(
        "file_name",
        "piece" if "piece" in files_df.columns else F.lit(0).alias("piece"),
        F.regexp_extract_all("content", F.lit(LINE_PATTERN), 0).alias("lines"),
    )
    return lines_df.withColumns({"n_lines": F.size(lines), "reason": reason})


def get_rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return the `file_name` and highest-priority `reason` of each file that failed validation."""
    reason = F.min_by(
        "reason", F.array_position(F.lit(REJECTION_REASONS), F.col("reason"))
    )
    return (
        validated_df.filter("reason IS NOT NULL")
        .groupBy("file_name")
        .agg(reason.alias("reason"))
    )


def parse_accepted_records(validated_df: DataFrame) -> DataFrame:
    """Parse the records of files that passed validation, including `pos` and `file_name`."""
    rejected_df = broadcast_if_small(get_rejected_files(validated_df))
    accepted_df = validated_df.filter("n_lines > 1").join(
        rejected_df, "file_name", "left_anti"
    )
    keys = accepted_df.selectExpr(
        "file_name", "piece", "explode(sequence(1, n_lines - 1)) AS line_no"
    )
    lines = accepted_df.selectExpr(
        "file_name", "piece", "posexplode(lines) AS (line_no, line)"
    )
    numbered_df = Ranking(keys, keys.columns).number(lines.filter("line_no > 0"), "pos")
    fields = [
        _extract_field(field_number).alias(name)
        for field_number, name in enumerate(CORPUS_FIELDS, 1)
    ]
    return numbered_df.select("pos", "file_name", *fields)


def _extract_field(field_number: int) -> Column:
    """Extract and unquote a field from a validated line; an empty field is null."""
    unquoted = F.regexp_replace(
        F.regexp_extract("line", THREE_FIELDS_PATTERN, field_number), r'\A"|"\z', ""
    )
    return F.nullif(F.replace(unquoted, F.lit('""'), F.lit('"')), F.lit(""))
