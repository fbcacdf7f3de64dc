"""Stage one and corpus maintenance: prepare the corpus, import and export CSV, and merge edits."""

from pyspark.sql import DataFrame, SparkSession

from embedmill.operators.corpus import (
    DEFAULT_SPLIT,
    assign_corpus_positions,
    select_split,
)
from embedmill.operators.edits import merge_edits, next_position
from embedmill.scratch import materialize, stage
from embedmill.sizing import run_concurrently, task_count
from embedmill.sources import folders
from embedmill.sources.corpus_csv import (
    parse_accepted_records,
    validate_corpus_files,
    read_corpus_csv,
    get_rejected_files,
    write_corpus_csv,
)
from embedmill.sources.csv_pieces import scan_records
from embedmill.sources.tables import CORPUS_FIELDS, SCHEMAS
from embedmill.sources.versions import (
    get_current_version,
    new_version,
    read_table,
    write_parquet,
    write_table,
)

NEXT_POSITION_FILE = "_first_free_position"


def read_corpus(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a corpus, including row positions, in "parquet" or "csv" format."""
    if file_format == "csv":
        return read_corpus_csv(spark, get_current_version(spark, path) or path)
    return read_table(spark, path, SCHEMAS["corpus_rows"])


def write_corpus(
    snapshot: DataFrame,
    output: str,
    split: str = DEFAULT_SPLIT,
    limit: int | None = None,
) -> DataFrame:
    """Take a split's first `limit` rows, drop incomplete ones, and write the rest with positions."""
    corpus = assign_corpus_positions(select_split(snapshot, split), limit).select(
        "pos", *CORPUS_FIELDS
    )
    return write_table(corpus, output, settings={"split": split, "limit": limit})


def prepare_corpus(
    snapshot: DataFrame,
    output: str,
    split: str = DEFAULT_SPLIT,
    limit: int | None = None,
) -> DataFrame:
    """Write the corpus to `<output>/table` and `<output>/csv`, and return the written table.

    Assigning positions leaves the rows sorted, so both outputs reuse that one shuffle.
    """
    corpus = assign_corpus_positions(select_split(snapshot, split), limit)
    sorted_corpus = materialize(corpus.select("pos", *CORPUS_FIELDS))
    writes = [
        lambda: write_table(sorted_corpus, f"{output}/table"),
        lambda: _overwrite_csv(sorted_corpus, f"{output}/csv"),
    ]
    return run_concurrently(snapshot.sparkSession, writes)[0]


def export_csv(corpus: DataFrame, output: str) -> str:
    """Overwrite the CSV export of a corpus at `output`, and return the new version's folder."""
    partitioned = corpus.repartitionByRange(task_count(corpus), "pos")
    return _overwrite_csv(partitioned.sortWithinPartitions("pos"), output)


def _overwrite_csv(sorted_corpus: DataFrame, output: str) -> str:
    with new_version(sorted_corpus.sparkSession, output) as folder:
        write_corpus_csv(sorted_corpus, folder)
    return folder


def ingest_csv(files: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Write the records of valid CSV files to `<output>/table`, and list the rejected files.

    Returns the written corpus and the list of rejected files, which goes to `<output>/rejected`.
    """
    validated = stage(validate_corpus_files(files))
    writes = [
        lambda: write_table(parse_accepted_records(validated), f"{output}/table"),
        lambda: write_table(get_rejected_files(validated), f"{output}/rejected"),
    ]
    return tuple(run_concurrently(files.sparkSession, writes))


def scan_csv(
    listing: DataFrame, output: str, *, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Parse the files in `listing` as parts of one CSV, and write its records to `<output>/table`.

    The first record is always treated as the header. Malformed records (more than three fields, or
    an unterminated quote) are kept and also listed in `<output>/faults`. With `strict` they raise
    an error instead, and the table is not replaced. Returns the table and the malformed records.
    """
    records = scan_records(listing, one_text=True).filter("pos IS NOT NULL")
    with new_version(listing.sparkSession, f"{output}/table") as folder:
        table = write_parquet(records, folder)
        malformed = table.filter(f"n_fields > {len(CORPUS_FIELDS)} OR ends_in_quoting")
        error_table = write_table(malformed.drop("title", "text"), f"{output}/faults")
        if strict and not error_table.isEmpty():
            raise ValueError(f"some records are malformed; see {output}/faults")
    return table, error_table


def get_next_position(corpus: DataFrame, root: str) -> int:
    """Return the next position that has never been assigned in the corpus stored at `root`.

    Each edited version stores the high-water mark from before the edit, so a new entity cannot
    reuse the position, and therefore the vector, of a previously deleted trailing row.
    """
    spark = corpus.sparkSession
    next_pos = next_position(corpus)
    high_water_mark_path = (
        f"{get_current_version(spark, root) or root}/{NEXT_POSITION_FILE}"
    )
    if folders.exists(spark, high_water_mark_path):
        return max(next_pos, int(folders.read_text(spark, high_water_mark_path)))
    return next_pos


def apply_edits(corpus: DataFrame, edits: DataFrame, output: str) -> DataFrame:
    """Merge edits into the corpus and write a new version of `output`, which may also be the source.

    Returns the merged rows with their `change` column.
    """
    spark = corpus.sparkSession
    next_pos = get_next_position(corpus, output)
    merged = merge_edits(corpus, edits, next_pos)
    with new_version(spark, output) as folder:
        write_parquet(merged.drop("change"), folder)
        folders.create_file(spark, f"{folder}/{NEXT_POSITION_FILE}", str(next_pos))
    return merged
