"""Queries over stored run reports. See `sources.reports.parse_reports` for the `files` input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.scratch import materialize
from embedmill.sources.reports import filter_report_files, parse_reports


def flatten_report_entries(reports: DataFrame) -> DataFrame:
    """Flatten parsed reports into one row per successful or failed chunk entry."""
    timestamp = F.col("report.timestamp")
    utc_timestamp = F.concat(timestamp, F.lit("Z")).try_cast("timestamp")
    stacked = reports.select(
        "file_path",
        "dim",
        F.coalesce(utc_timestamp, timestamp.try_cast("timestamp")).alias("reported_at"),
        F.expr("""stack(2, true, report.successful_chunks, skipped.successful_chunks,
                        false, report.failed_chunks, skipped.failed_chunks)
                   AS (success, entries, n_skipped)"""),
    )
    entries = stacked.selectExpr(
        "* EXCEPT (entries)", "posexplode(entries) AS (entry_no, entry)"
    )
    return entries.select(
        "file_path",
        "success",
        F.expr("n_skipped + entry_no AS entry_no"),
        "dim",
        "reported_at",
        _parse_json_integer(F.col("entry.chunk_start")).alias("chunk_start"),
        F.col("entry.rows").alias("n_rows"),
        "entry.filename",
        "entry.error",
    )


def find_unreadable_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that did not parse as a JSON object, with an `error` message."""
    return reports.filter("report IS NULL AND piece = 0").selectExpr(
        "folder", "dim", "file_path", "'not a valid JSON object' AS error"
    )


def parse_latest_reports(files: DataFrame) -> DataFrame:
    """Parse only the latest report per folder and dimension; `n_reports` is the total count."""
    latest = filter_report_files(files).groupBy("folder", "dim")
    latest = latest.agg(
        F.count_distinct("file_path").alias("n_reports"),
        F.max("file_path").alias("file_path"),
    )
    return parse_reports(
        materialize(files.drop("folder", "dim").join(latest, "file_path"))
    )


def get_failed_chunk_starts(reports: DataFrame) -> DataFrame:
    """Return the `chunk_start` of each failure in parsed reports, skipping unknown values."""
    chunk_starts = reports.selectExpr(
        "explode(report.failed_chunks.chunk_start) AS start"
    )
    return chunk_starts.select(
        _parse_json_integer(F.col("start")).alias("chunk_start")
    ).dropna()


def get_retry_status(files: DataFrame) -> DataFrame:
    """Classify the latest report per folder and dimension as "corrupt", "clean" or "retry"."""
    chunk_starts = F.transform("report.failed_chunks.chunk_start", _parse_json_integer)
    grouped = parse_latest_reports(files).groupBy(
        "folder", "dim", "n_reports", "file_path"
    )
    reports = grouped.agg(
        F.every(F.isnotnull("report")).alias("readable"),
        F.flatten(F.collect_list(chunk_starts)).alias("starts"),
    )
    return reports.selectExpr(
        "* EXCEPT (readable, starts)",
        """CASE WHEN NOT readable THEN 'corrupt'
                WHEN size(starts) = 0 THEN 'clean'
                ELSE 'retry' END AS status""",
        "IF(readable, sort_array(array_distinct(array_compact(starts))), NULL) AS retry_starts",
        "IF(readable, bigint(size(filter(starts, s -> s IS NULL))), NULL) AS unknown_failures",
    )


def _parse_json_integer(value: Column) -> Column:
    """Parse a JSON value as an integer. Strings keep their quotes, so they cast to null."""
    return F.to_json(value).try_cast("bigint")
