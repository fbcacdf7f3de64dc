"""A ground-truth bundle: the tables `train`, `test`, `neighbors` and `distances` under one name.

Each is a folder `part=<name>` of Parquet, keyed by `idx`. `neighbors` holds train indices, and
beside them the ids of those rows. A fifth part, `quarantine`, lists the vectors that were left
out. Bundles of several dimensions lie side by side, for example in `dim=512` and `dim=1024`.
"""

import json
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.sizing import run_concurrently
from embedmill.sources import folders
from embedmill.sources.versions import require_version

SUMMARY_FILE = "_summary.json"
VECTORS_SCHEMA = "idx bigint, id bigint, embedding array<double>"
PART_SCHEMAS = {
    "train": VECTORS_SCHEMA,
    "test": VECTORS_SCHEMA,
    "neighbors": "idx bigint, id bigint, neighbors array<bigint>, neighbor_ids array<bigint>",
    "distances": "idx bigint, distances array<double>",
    "quarantine": "id bigint, status string",
}


@dataclass(frozen=True)
class Bundle:
    """The bundle parts stored in one folder, partitioned by `dim` if `by_dimension` is set."""

    spark: SparkSession
    folder: str
    by_dimension: bool = False

    @classmethod
    def open(
        cls, spark: SparkSession, root: str, by_dimension: bool = False
    ) -> "Bundle":
        """Open the latest completed version of the bundle at `root`."""
        return cls(spark, require_version(spark, root), by_dimension)

    @property
    def variant_columns(self) -> list[str]:
        """The partition columns that distinguish the bundle's dimensions."""
        return ["dim"] if self.by_dimension else []

    def of_dimension(self, dim: int) -> "Bundle":
        """Return the bundle for a single `dim` partition."""
        return Bundle(self.spark, f"{self.folder}/dim={dim}")

    def add(self, df: DataFrame) -> None:
        """Append rows to the partitions given by their `part` column."""
        df.write.parquet(
            self.folder, mode="append", partitionBy=[*self.variant_columns, "part"]
        )

    def add_parts(self, **parts: DataFrame) -> None:
        """Write complete parts by name, concurrently unless they share `dim` partition folders."""
        if self.by_dimension:
            for name, df in parts.items():
                self.add(df.withColumn("part", F.lit(name)))
        else:
            writes = [
                partial(parts[name].write.parquet, f"{self.folder}/part={name}")
                for name in parts
            ]
            run_concurrently(self.spark, writes)

    def add_summary(self, summary: dict) -> None:
        """Write a summary of how the bundle was built and the sizes of its splits."""
        folders.create_file(
            self.spark, f"{self.folder}/{SUMMARY_FILE}", json.dumps(summary)
        )

    def summary(self) -> dict:
        """Read the summary written by `add_summary`."""
        return json.loads(
            folders.read_text(self.spark, f"{self.folder}/{SUMMARY_FILE}")
        )

    def part(self, name: str) -> DataFrame:
        """Read one of the parts defined in `PART_SCHEMAS`."""
        schema = f"{PART_SCHEMAS[name]}, {'dim int, ' if self.by_dimension else ''}part string"
        df = self.spark.read.schema(schema).parquet(self.folder)
        return df.filter(F.col("part") == name).drop("part")

    def lists(self) -> DataFrame:
        """Return the aligned `neighbors`, `neighbor_ids` and `distances` arrays per test row."""
        return self.part("neighbors").join(
            self.part("distances"), [*self.variant_columns, "idx"]
        )

    def ranked_neighbors(self) -> DataFrame:
        """Return one row per test row and neighbour, with a 1-based `rank`."""
        exploded_df = self.lists().selectExpr(
            *self.variant_columns,
            "idx",
            "id",
            "posexplode(arrays_zip(neighbors, neighbor_ids, distances)) AS (place, hit)",
        )
        return exploded_df.selectExpr(
            *self.variant_columns,
            "idx AS test_idx",
            "id AS test_id",
            "place + 1 AS rank",
            "hit.neighbors AS neighbor_idx",
            "hit.neighbor_ids AS neighbor_id",
            "hit.distances AS distance",
        )
