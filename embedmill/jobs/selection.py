"""Embed an arbitrary subset of rows, such as the gaps in a dataset, with response caching.

Sparse rows would leave the chunks of the position grid nearly empty, so they are batched into full
requests in position order instead. Each response is cached under the hash of its request.
"""

import hashlib
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame

from embedmill.functions.text import build_model_input
from embedmill.jobs.publish import IncompleteDataset
from embedmill.models import Reply, Request
from embedmill.operators.chunks import flatten_chunks
from embedmill.operators.embedding import Embedder, embed_chunks
from embedmill.operators.ordering import Ranking
from embedmill.scratch import stage
from embedmill.sources import folders, npy
from embedmill.sources.files import Files


@dataclass(frozen=True, kw_only=True)
class CachingEmbedder(Embedder):
    """An embedder that caches successful responses in `folder` and checks it before each request."""

    folder: str

    def send(self, request: Request) -> Reply:
        """Return a valid cached response with 0 attempts, or call the model on a cache miss."""
        cache_key = json.dumps([self.model.name, request.dim, list(request.inputs)])
        files = Files()
        digest = hashlib.sha256(cache_key.encode()).hexdigest()
        path = f"{self.folder}/{digest[:2]}/{digest}.npy"
        content = files.read(path)[0] if files.exists(path) else None
        if (
            vectors := npy.decode(content, len(request.inputs), request.dim)
        ) is not None:
            return Reply(vectors, 0, None, 0.0)
        response = Embedder.send(self, request)
        if response.error is None:
            files.write(path, npy.encode(response.vectors, compact=self.compact_shards))
        return response


def embed_selection(
    rows: DataFrame, cache_dir: str, embedder: Embedder, dim: int
) -> DataFrame:
    """Eagerly add an `embedding` of each row's `title` and `text`; `pos` must be unique.

    Raises `IncompleteDataset` if a request keeps failing, after all others have been tried. A
    rerun with the same rows and `cache_dir` sends only the requests that have no cached response.
    """
    caching_embedder = CachingEmbedder(
        **vars(embedder), folder=folders.qualify_path(rows.sparkSession, cache_dir)
    )
    with_inputs = rows.withColumn("_input", build_model_input())
    chunks = Ranking(rows, ["pos"]).chunks(with_inputs, embedder.chunk_size)
    requests = chunks.selectExpr(
        "rows[0].pos AS chunk_start",
        "n_rows",
        f"{dim} AS dim",
        "rows",
        "rows._input AS inputs",
    )
    responses = flatten_chunks(embed_chunks(requests, caching_embedder), "error")
    embedded = stage(responses.select(*rows.columns, "embedding", "error"))
    if failure := embedded.filter("error IS NOT NULL").select("pos", "error").first():
        raise IncompleteDataset(
            f"position {failure.pos} has no vector of {dim}: {failure.error}"
        )
    return embedded.drop("error")
