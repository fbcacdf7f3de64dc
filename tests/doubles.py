"""Test doubles and helpers shared across test modules."""

import json
import os
import threading
from dataclasses import dataclass
from pathlib import Path
from uuid import uuid4

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from embedmill.models import DigestModel, Request, RetryPolicy
from embedmill.operators.embedding import Embedder


@dataclass(frozen=True)
class RecordingModel:
    """A `DigestModel` wrapper that logs each request to a file and can inject failures by chunk.

    Chunks in `failing` raise an error. Chunks in `fatal` kill the worker process on the task's
    first attempt to simulate executor loss. Chunks in `hanging` block forever.
    """

    log: Path
    failing: tuple[int, ...] = ()
    fatal: tuple[int, ...] = ()
    hanging: tuple[int, ...] = ()
    max_length: int | None = None
    name: str = "m1"

    def embed(self, request: Request):
        if request.start in self.fatal and TaskContext.get().attemptNumber() == 0:
            os._exit(1)
        self.log.mkdir(exist_ok=True)
        entry = {**vars(request), "task": TaskContext.get().partitionId()}
        (self.log / uuid4().hex).write_text(json.dumps(entry))
        if request.start in self.hanging:
            threading.Event().wait()
        if request.start in self.failing:
            raise ConnectionError("made-up outage")
        return DigestModel(self.name, self.max_length).embed(request)

    def embedder(self, **options) -> Embedder:
        """Return an `Embedder` for this model that does not sleep between retries."""
        return Embedder(self, **{"retry": RetryPolicy(sleep=False), **options})

    def logged(self, field: str) -> list:
        """Return the sorted values of `field` across all logged requests."""
        return sorted(
            json.loads(path.read_text())[field] for path in self.log.glob("*")
        )


def make_corpus(spark: SparkSession, n_rows: int = 130) -> DataFrame:
    """Return a corpus where row i has ID `e<i>` and model input `title<i> text<i>`."""
    column_exprs = [
        "'e' || id AS _id",
        "'title' || id AS title",
        "'text' || id AS text",
    ]
    return spark.range(n_rows).selectExpr("id AS pos", *column_exprs)


def get_expected_vector(text: str, dim: int) -> list[float]:
    """Return the embedding that `DigestModel` produces for `text`."""
    return DigestModel().embed(Request([text], dim))[0].tolist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(selected_df.columns).collect()]


def to_local_path(path: str) -> Path:
    """Convert a local path with an optional `file:` scheme to a `Path`."""
    return Path(path.removeprefix("file:"))


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Execute a DataFrame and count the rows read by its Parquet scans. AQE must be disabled."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    nodes = map(leaves.apply, range(leaves.size()))
    scans = [node for node in nodes if "parquet" in node.nodeName()]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
