"""An exact self-join of documents by the Jaccard similarity of their word shingles.

1. Distinct texts are hash-partitioned into packs of a few megabytes, so that exact duplicates are
   processed once.
2. Each pack looks up the global frequency of its shingles, using few messages (`frequencies`).
3. Prefix filtering: two similar texts must share a shingle in their prefixes, i.e. their rarest
   shingles. Most prefixes contain only shingles unique to one text, and those texts are pruned.
4. The remaining candidates are grouped by the smallest text id of each prefix shingle. Within a
   group, an inverted index of the full sets is searched with DivideSkip (`divide_skip`, `tiles`).

Shingles are compared by 64-bit hashes and texts by SHA-256; nothing else is approximate.
"""

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.llm.arrays import lengths_to_offsets, parent_indices
from embedmill.llm.divide_skip import find_similar_sets
from embedmill.llm.frequencies import MESSAGE, Butterfly
from embedmill.llm.texts import to_flat_bytes, compute_shingle_sets, sanitized_text
from embedmill.llm.tiles import link_groups
from embedmill.operators.joins import lookup_join
from embedmill.scratch import stage
from embedmill.sizing import MIB, broadcast_if_small

PACK_BYTES = 4 * MIB
BLOCK_SHINGLES = 1 << 19
SMALLEST_BLOCK = 1 << 14
# Fixed per-text overhead, in bytes when sizing packs and in shingles when sizing blocks.
TEXT_OVERHEAD = 64
SETS = "digest binary, n_shingles bigint, prefix array<bigint>, shingles binary"


def cluster_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row with a non-null id.

    Two documents are linked if their shingle sets (`texts.compute_shingle_sets`) have a Jaccard
    similarity of at least `threshold`, in exact arithmetic. `component_id` is the smallest id in
    the connected component, and `n_links` is the number of directly linked documents. Texts are
    never truncated. Null texts and texts without words have no links. Rows that share an id are
    treated as one document and all receive its result; if their texts differ, the one with the
    smallest digest is used. Each task compares two blocks of up to about `block_shingles`
    shingles; this setting does not affect the result.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need a word, and the threshold must be above 0 and at most 1"
        )
    rule = _Rule(shingle_words, Fraction(threshold).limit_denominator(1_000_000))
    docs = docs.select(F.col("doc_id").cast("bigint"), sanitized_text()).filter(
        "doc_id IS NOT NULL"
    )
    summary = F.struct(
        _digest("text").alias("digest"), F.octet_length("text").alias("n_bytes")
    )
    by_id = docs.select("doc_id", summary.alias("text")).groupBy("doc_id")
    by_id = by_id.agg(F.min("text").alias("text"), F.count("*").alias("n_rows"))
    doc_digests = stage(by_id.select("doc_id", "n_rows", "text.*"))
    texts = stage(
        doc_digests.groupBy("digest", "n_bytes").agg(
            F.min("doc_id").alias("node"), F.count("*").alias("copies")
        )
    )
    n_bytes = (
        texts.agg(F.sum(F.col("n_bytes").cast("bigint") + TEXT_OVERHEAD)).first()[0]
        or 0
    )
    sets = stage(_build_shingle_prefixes(docs, rule, n_bytes))
    links = link_groups(
        _assign_prefix_groups(sets, texts), rule, SMALLEST_BLOCK, block_shingles
    )

    clusters = texts.join(sets.select("digest", "n_shingles"), "digest").join(
        links, "node", "left"
    )
    clusters = clusters.select(
        "digest",
        "n_shingles",
        F.coalesce("component", "node").alias("component"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    is_empty = F.col("n_shingles") == 0
    result = lookup_join(
        doc_digests, stage(clusters), ["digest"], salt_by=["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        F.when(is_empty, F.col("doc_id"))
        .otherwise(F.col("component"))
        .alias("component_id"),
        F.when(is_empty, 0).otherwise(F.col("n_links")).alias("n_links"),
        F.explode(F.sequence(F.lit(1), "n_rows")).alias("repeat"),
    )
    return result.drop("repeat")


def deduplicate_by_jaccard(docs: DataFrame, **settings) -> DataFrame:
    """Keep the row with the smallest id in each `cluster_near_duplicates` cluster.

    All columns are preserved. Rows with a null id belong to no cluster and are kept. Among rows
    that share an id, one containing the compared text is chosen deterministically.
    """
    by_id = cluster_near_duplicates(docs, **settings).groupBy(
        F.col("doc_id").alias("id"), "component_id"
    )
    duplicate_ids = broadcast_if_small(
        by_id.count().filter("id != component_id OR count > 1")
    )
    unique_docs = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["id"], "left_anti"
    )
    repeated_ids = duplicate_ids.filter("id = component_id")
    if repeated_ids.isEmpty():
        return unique_docs
    repeated_docs = docs.join(
        repeated_ids, docs["doc_id"] == repeated_ids["id"], "left_semi"
    )
    sort_key = F.struct(_digest(sanitized_text()), _digest(F.to_json(F.struct("*"))))
    first_rows = repeated_docs.groupBy("doc_id").agg(
        F.min_by(F.struct("*"), sort_key).alias("row")
    )
    return unique_docs.union(first_rows.select("row.*"))


def _digest(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def _build_shingle_prefixes(docs: DataFrame, rule: "_Rule", n_bytes: int) -> DataFrame:
    """Return a `SETS` row per distinct text; `prefix` and `shingles` are null if it is pruned."""
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    network = Butterfly.spanning(max(parallelism, math.ceil(n_bytes / PACK_BYTES)))
    pack_id = F.pmod(F.xxhash64("text"), F.lit(network.n_nodes)).alias("pack")
    packs = (
        docs.groupBy(pack_id).agg(F.collect_set("text").alias("texts")).groupBy("pack")
    )
    requests = packs.applyInArrow(lambda pack: rule.ask(pack, network), MESSAGE)
    return packs.cogroup(network.answer(requests)).applyInArrow(
        lambda pack, responses: rule.choose_prefixes(pack, responses, network), SETS
    )


def _assign_prefix_groups(sets: DataFrame, texts: DataFrame) -> DataFrame:
    """Group texts by each prefix shingle's smallest text id, so near-duplicates need few groups."""
    candidates = sets.filter(F.col("prefix").isNotNull())
    nodes = texts.join(candidates.select("digest"), "digest").select(
        "digest", "node", "copies"
    )
    candidates = candidates.join(broadcast_if_small(nodes), "digest")
    postings = candidates.select("node", F.explode("prefix").alias("key"))
    leaders = postings.groupBy("key").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    # Once materialized, this side has no aggregate above its shuffle, so Spark can split skewed keys.
    leaders = stage(leaders.filter("n > 1").drop("n"))
    groups = postings.join(leaders, "key").groupBy("node")
    groups = broadcast_if_small(groups.agg(F.collect_set("leader").alias("groups")))
    weight = (F.col("n_shingles") + TEXT_OVERHEAD).alias("weight")
    payload = F.col("shingles").alias("payload")
    return candidates.join(groups, "node").select(
        "node", "copies", "groups", weight, payload
    )


@dataclass(frozen=True)
class _Rule:
    """The Jaccard `tiles.SimilarityRule`, and the task functions that depend on its settings."""

    shingle_words: int
    threshold: Fraction

    def ask(self, pack: pa.Table, network: Butterfly) -> pa.Table:
        """Build frequency requests for all shingles in a pack."""
        shingles, _ = compute_shingle_sets(pack["texts"][0].values, self.shingle_words)
        return network.ask(pack["pack"][0].as_py(), shingles)

    def choose_prefixes(
        self, pack: pa.Table, responses: pa.Table, network: Butterfly
    ) -> pa.Table:
        """Sort each text's shingles by frequency rank and keep the shared part of its prefix."""
        texts = pack["texts"][0].values
        shingles, sizes = compute_shingle_sets(texts, self.shingle_words)
        ranks = network.ranks(shingles, responses)
        n_unshared = np.bincount(
            parent_indices(sizes)[ranks == 0], minlength=len(sizes)
        )
        min_match_sizes = -(
            sizes * self.threshold.numerator // -self.threshold.denominator
        )
        prefix_sizes = np.minimum(sizes, sizes - min_match_sizes + 1)

        offsets = lengths_to_offsets(sizes)
        prefixes = [None] * len(texts)
        sets = [None] * len(texts)
        for i in np.flatnonzero(n_unshared < prefix_sizes):
            span = slice(offsets[i], offsets[i + 1])
            shared = np.argsort(ranks[span], kind="stable")[
                n_unshared[i] : prefix_sizes[i]
            ]
            # Length filter: keys encode the smaller set's magnitude, so very unequal sizes never join.
            min_bits, max_bits = (
                int(n[i]).bit_length() for n in (min_match_sizes, sizes)
            )
            keys = shingles[span][shared].view(np.int64)[:, None] ^ np.arange(
                min_bits, max_bits + 1
            )
            prefixes[i], sets[i] = keys.ravel(), shingles[span].tobytes()
        digests = [
            hashlib.sha256(text).digest() for text in texts.cast("binary").to_pylist()
        ]
        prefixes = pa.array(prefixes, pa.list_(pa.int64()))
        sets = pa.array(sets, pa.binary())
        return pa.table(
            {
                "digest": digests,
                "n_shingles": sizes,
                "prefix": prefixes,
                "shingles": sets,
            }
        )

    def find_links(
        self, sets: pa.Array, n_first: int
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Find the similar pairs of sets within one tile."""
        data, offsets = to_flat_bytes(sets)
        return find_similar_sets(
            data.view(np.uint64), np.diff(offsets) // 8, n_first, self.threshold
        )

    def centre(self, sets: pa.Array) -> bytes:
        """Return the shingles that occur in more than half of the sets."""
        shingles, counts = np.unique(
            to_flat_bytes(sets)[0].view(np.uint64), return_counts=True
        )
        return shingles[2 * counts > len(sets)].tobytes()

    def are_central(self, sets: pa.Array, centre: bytes) -> np.ndarray:
        """Flag sets whose Jaccard distance (a metric) to `centre` is at most half the link limit."""
        (data, offsets), centre_set = to_flat_bytes(sets), np.frombuffer(
            centre, np.uint64
        )
        is_shared = pc.is_in(data.view(np.uint64), pa.array(centre_set)).to_numpy(
            zero_copy_only=False
        )
        n_shared = np.diff(lengths_to_offsets(is_shared)[offsets // 8])
        n_union = np.diff(offsets // 8) + len(centre_set) - n_shared
        min_similarity = (1 + self.threshold) / 2
        return (
            n_shared * min_similarity.denominator >= n_union * min_similarity.numerator
        )
