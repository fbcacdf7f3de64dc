"""Embed a corpus with a hosted model service, or simulate it in a dry run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.jobs.embed import embed_corpus
from embedmill.models import HostedModel, OfflineService, RetryPolicy
from embedmill.models.interface import DEFAULT_DIM
from embedmill.operators.embedding import Embedder

DEFAULT_CONCURRENCY = 16


def embed_hosted(
    corpus: DataFrame,
    output: str,
    model_name: str,
    url: str | None = None,
    *,
    rehearse: bool = False,
    dim: int = DEFAULT_DIM,
    concurrency: int = DEFAULT_CONCURRENCY,
) -> DataFrame:
    """Check the API key and the service at `url`, embed the corpus, and return each chunk's outcome.

    Pass `rehearse` instead of a URL for a dry run, which makes no network requests and produces
    synthetic vectors. Its rows are flagged as `rehearsal`, and its folder is registered under a
    different model name so that a real run cannot resume or publish it.
    """
    if rehearse == bool(url):
        raise ValueError("give either the URL of a service or ask for a rehearsal")
    if rehearse:
        model = OfflineService().model(f"{model_name}-rehearsal")
        retry = RetryPolicy(sleep=False)
    else:
        model = HostedModel(url, model_name)
        retry = RetryPolicy()
        model.check(dim, retry)
    embedder = Embedder(
        model, concurrency=concurrency, retry=retry, compact_shards=True
    )
    outcomes = embed_corpus(corpus, output, embedder, [dim]).outcomes
    return outcomes.select(
        "chunk_start",
        F.size("rows").cast("bigint").alias("n_rows"),
        *("dim", "file_name", "status", "attempts", "error"),
        F.lit(rehearse).alias("rehearsal"),
    )
