"""Search over quantized vectors, which are much cheaper to scan than the full dataset."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from embedmill.learning.quantizer import (
    MAX_ITERATIONS,
    Codebooks,
    AsymmetricCosine,
    train_codebooks,
)
from embedmill.operators.split import DEFAULT_SEED
from embedmill.operators.vectors import quantize_sign_bits
from embedmill.search.evaluation import with_distances
from embedmill.search.exact import knn_join
from embedmill.search.metrics import Hamming
from embedmill.sizing import repartition_if_small
from embedmill.sources.versions import new_version, require_version, write_parquet

CODES_SCHEMA = "pos bigint, codes binary"
CODEBOOKS_SCHEMA = "block int, code int, codeword array<double>"


@dataclass(frozen=True)
class CodeIndex:
    """A product quantization (PQ) index: `codes` holds `pos` and one byte per subvector."""

    codebooks: Codebooks
    codes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        output: str,
        dim: int,
        n_bytes: int,
        *,
        max_iterations: int = MAX_ITERATIONS,
        seed: int = DEFAULT_SEED,
    ) -> "CodeIndex":
        """Train codebooks on all valid vectors and store each vector as an `n_bytes`-byte code."""
        spark = vectors.sparkSession
        vectors = vectors.select("pos", "embedding")
        codebooks = train_codebooks(
            vectors, dim, n_bytes, max_iterations=max_iterations, seed=seed
        )
        with new_version(spark, output) as folder:
            write_parquet(codebooks.to_table(spark), f"{folder}/codebooks")
            codes = write_parquet(
                codebooks.compress(repartition_if_small(vectors, "pos")),
                f"{folder}/codes",
            )
        return cls(codebooks, codes)

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "CodeIndex":
        """Open the latest version of the index at `root`."""
        folder = require_version(spark, root)
        codebooks = spark.read.schema(CODEBOOKS_SCHEMA).parquet(f"{folder}/codebooks")
        codes = spark.read.schema(CODES_SCHEMA).parquet(f"{folder}/codes")
        return cls(Codebooks.from_table(codebooks), codes)

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return each query's top k by `estimate`, the cosine distance approximated from codes."""
        codes_df = self.codes.withColumnRenamed("codes", "embedding")
        metric = AsymmetricCosine(self.codebooks)
        knn_df = knn_join(queries, codes_df, k, dim=self.codebooks.dim, metric=metric)
        return knn_df.withColumnRenamed("distance", "estimate")


def search_sign_bits(
    queries: DataFrame,
    vectors: DataFrame,
    bits: DataFrame,
    k: int,
    n_candidates: int,
    *,
    dim: int,
) -> DataFrame:
    """Select candidates by Hamming distance, then rerank by exact `distance` and keep the top k.

    `bits` is the output of `quantize_sign_bits` for `vectors`. Full-precision distances are
    computed only for the candidates.
    """
    query_bits = quantize_sign_bits(queries.select("query_id", "embedding"))
    candidates = knn_join(
        query_bits,
        bits.select("pos", "embedding"),
        n_candidates,
        dim=dim,
        metric=Hamming(),
    )
    candidates = candidates.selectExpr(
        "query_id", "pos", "int(distance) AS differing_bits"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "pos")
    )
    reranked_df = with_distances(candidates, queries, vectors).withColumn("rank", rank)
    return reranked_df.filter(F.col("rank") <= k).select(
        "query_id", "rank", "pos", "differing_bits", "distance"
    )
