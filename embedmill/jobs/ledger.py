"""Run tracking: convert between the ledger and run reports, and maintain chunk states."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.operators.ledger import CHUNK_KEY, chunk_states
from embedmill.operators.reports import flatten_report_entries, find_unreadable_reports
from embedmill.scratch import materialize
from embedmill.sizing import run_concurrently, repartition_if_small
from embedmill.sources import folders
from embedmill.sources.incremental import KeyedTable
from embedmill.sources.reports import filter_report_files, parse_reports, write_reports
from embedmill.sources.tables import SCHEMAS
from embedmill.sources.versions import new_version, write_table

STATE_SCHEMA = (
    "model string, dim int, chunk_start bigint, run_id bigint, success boolean, error string, "
    "finished_at timestamp, n_outcomes bigint, total_attempts bigint, first_success_at timestamp"
)


def write_run_reports(outcomes: DataFrame, output: str) -> DataFrame:
    """Write one report per run and model, each to its own folder, and return the summaries."""
    spark = outcomes.sparkSession
    with new_version(spark, folders.qualify_path(spark, output)) as root:
        folder = F.format_string(
            "%s/run-%d-%s", F.lit(root), "run_id", F.url_encode("model")
        )
        return write_reports(
            outcomes.distinct().withColumn("folder", folder), ["run_id", "model"]
        )


def scan_run_reports(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Return the entries of all readable reports, and list unreadable ones at `quarantine_path`."""
    reports = materialize(
        parse_reports(repartition_if_small(filter_report_files(files), "file_path"))
    )
    write_table(find_unreadable_reports(reports), quarantine_path)
    return flatten_report_entries(reports)


class ChunkStateTable:
    """The current state of every chunk, updated incrementally from batches of ledger outcomes.

    A merge first upserts the batch's outcomes by id, then recomputes the states of the affected
    chunks from all their stored outcomes. Both steps are idempotent, so a replayed batch changes
    nothing and an interrupted merge can be retried.
    """

    def __init__(self, spark: SparkSession, root: str):
        outcome_schema = SCHEMAS["chunk_outcomes"]
        self.states = KeyedTable(spark, f"{root}/states", STATE_SCHEMA, CHUNK_KEY)
        self.quarantine = KeyedTable(
            spark, f"{root}/quarantine", outcome_schema, ["outcome_id"]
        )
        self._outcomes = KeyedTable(
            spark,
            f"{root}/outcomes",
            outcome_schema,
            ["outcome_id"],
            lookup_by=CHUNK_KEY,
        )

    def merge(self, batch: DataFrame) -> None:
        """Merge outcomes idempotently and in any order; quarantine those with a null `chunk_start`."""
        writes = [
            lambda: self._merge_placed(batch.filter("chunk_start IS NOT NULL")),
            lambda: self.quarantine.upsert(
                batch.filter("chunk_start IS NULL").distinct()
            ),
        ]
        run_concurrently(batch.sparkSession, writes)

    def _merge_placed(self, outcomes: DataFrame) -> None:
        self._outcomes.upsert(outcomes.distinct())
        affected_keys = outcomes.select(*CHUNK_KEY).distinct()
        self.states.upsert(chunk_states(self._outcomes.read(affected_keys)))
