"""Toxicity scoring with a k-nearest-neighbour classifier over TF-IDF cosine similarity.

The vocabulary is every word in the labelled examples. Toxicity usually depends on a few words,
whereas plain TF-IDF matches texts by topic, so each IDF is multiplied by a boost that grows with
the word's association with the toxic label (supervised term weighting; Debole and Sebastiani,
2003). Exact nearest neighbours come from a broadcast block-max inverted index, so no text is
shuffled. Their votes are distance-weighted and calibrated into probabilities with Platt scaling,
which is fitted to the examples' leave-one-out votes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from embedmill.batches import build_list_array
from embedmill.llm.arrays import lengths_to_offsets, parent_indices
from embedmill.llm.block_max import BlockMaxIndex, SparseRows
from embedmill.llm.fitting import (
    bounded_sample,
    get_valid_labels,
    hash_uniform,
    cache_per_worker,
    sum_over_partitions,
)
from embedmill.llm.texts import (
    limit_arrow_batch_size,
    filter_texts,
    map_texts,
    tokenize_words,
    compute_shingle_sets,
    split_text_batches,
    sanitized_text,
)
from embedmill.scratch import materialize
from embedmill.sizing import MIB

# A word's lift is the Wilson lower bound of its toxic rate at this z-score, rescaled so that the
# base rate maps to 0 and a rate of 1 maps to 1. Its IDF boost is 1 + STRESS * lift**2.
CONFIDENCE = 3.0
STRESS = 1000.0
# Minimum lift for a word to be reported as a cue.
MIN_CUE_LIFT = 0.2
# Keeps the weight of an example at distance 0 finite.
DISTANCE_FLOOR = 0.05
# Rounding unit vectors to multiples of this step makes dot products exact in any summation order.
WEIGHT_STEP = 2.0**-26
POSTING_BYTES = 16
MAX_EVIDENCE_EXAMPLES = 3
SCORES_SCHEMA = (
    "score double, cues array<string>, "
    "evidence array<struct<doc_id: bigint, similarity: double, label: int>>"
)


@dataclass(frozen=True)
class TermWeights:
    """The vocabulary with each word's `idf` and `lift`, and the IDF for out-of-vocabulary words."""

    words: pa.Array
    idf: np.ndarray
    lift: np.ndarray
    unknown_idf: float

    def vectors(self, words: pa.Array, counts: SparseRows) -> SparseRows:
        """Convert the output of `count_words` to unit vectors of (1 + log count) * IDF * boost.

        Out-of-vocabulary words contribute to a vector's norm but are not stored.
        """
        term_ids = pc.index_in(words, self.words).fill_null(-1).to_numpy()
        boosted_idf = np.append(
            self.idf * (1 + STRESS * self.lift**2), self.unknown_idf
        )[term_ids]
        weights = (1 + np.log(counts.weights)) * boosted_idf[counts.terms]
        weights /= np.sqrt(np.bincount(counts.rows, weights**2))[counts.rows]
        weights = np.round(weights / WEIGHT_STEP) * WEIGHT_STEP
        term_ids = term_ids[counts.terms]
        in_vocab = term_ids >= 0
        return SparseRows(
            counts.n_rows, counts.rows[in_vocab], term_ids[in_vocab], weights[in_vocab]
        )


class ToxicityModel:
    """A k-NN toxicity classifier: term weights, an example index and Platt scaling parameters."""

    def __init__(self, terms: TermWeights, examples: "Examples", neighbours: int):
        self.terms, self._neighbours = terms, neighbours
        vectors = terms.vectors(examples.words, examples.counts)
        self._index = BlockMaxIndex(vectors, len(terms.words))
        # Append a label for missing neighbours (index -1), which vote as unrelated clean texts.
        self.example_ids = examples.ids
        self._labels = np.append(examples.labels, 0)
        hits, cosines = self._index.search(vectors, neighbours + 1)
        is_self_match = hits == np.arange(len(hits))[:, None]
        non_self = np.argsort(is_self_match, axis=1, kind="stable")[:, :neighbours]
        votes = self._vote(
            *(np.take_along_axis(values, non_self, 1) for values in (hits, cosines))
        )
        self.slope, self.intercept = _fit_platt_scaling(
            votes, examples.labels, examples.stands_for
        )

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        max_examples: int = 4096,
        max_example_bytes: int = 48 * MIB,
        neighbours: int = 10,
    ) -> "ToxicityModel":
        """Fit the model on `labels`, where `label` is 1 for a toxic `doc_id` and 0 for a clean one.

        Labelled documents are sampled by id hash, without truncation, up to `max_examples`
        documents or `max_example_bytes` of word counts. These two limits bound the model size. The
        minority class gets up to half of `max_examples`. Document frequencies are computed over all
        of `docs`. Null labels and labels of unknown documents are ignored.
        """
        examples = Examples.draw(docs, labels, max_examples, max_example_bytes)
        doc_freqs = _count_document_frequencies(docs, examples.words)
        # Out-of-vocabulary words get the maximum IDF, as if their document frequency were 0.
        max_idf = 1 + np.log1p(doc_freqs[-1])
        idf = max_idf - np.log1p(doc_freqs[:-1])
        terms = TermWeights(examples.words, idf, examples.lifts(), max_idf)
        return cls(terms, examples, neighbours)

    @property
    def cues(self) -> pa.Array:
        """The words associated with the toxic label, in descending order of lift."""
        order = np.argsort(-self.terms.lift, kind="stable")
        return self.terms.words.take(order[self.terms.lift[order] >= MIN_CUE_LIFT])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `score`, `cues` and `evidence` for each row, including duplicates.

        `score` is the probability of label 1, `cues` lists the cue words in the text, and
        `evidence` lists the nearest examples with their cosine similarities. Ties are broken by the
        order of `Examples`. Texts are never truncated. A text that shares no word with any example
        scores 0 with no evidence; this includes null texts, and all texts if there are no labels.
        """
        get_model = cache_per_worker(docs.sparkSession, lambda: self)
        return map_texts(docs, lambda texts: get_model().rate(texts), SCORES_SCHEMA)

    def keep_clean(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to rows whose `score` is below `threshold`, preserving all input columns."""
        get_model = cache_per_worker(docs.sparkSession, lambda: self)
        return filter_texts(docs, lambda texts: get_model().rate(texts)[0] < threshold)

    def rate(self, texts: pa.Array) -> list[np.ndarray | pa.Array]:
        """Score one batch of texts and return the columns of `SCORES_SCHEMA`."""
        vectors = self.terms.vectors(*count_words(texts))
        hits, cosines = self._index.search(vectors, self._neighbours)
        scores = _sigmoid(self.slope * self._vote(hits, cosines) + self.intercept)

        is_cue = self.terms.lift[vectors.terms] >= MIN_CUE_LIFT
        cues = self.terms.words.take(vectors.terms[is_cue]).cast(pa.string())
        cues = build_list_array(
            cues, np.bincount(vectors.rows[is_cue], minlength=len(texts))
        )
        is_evidence = (hits >= 0) & (
            np.arange(self._neighbours) < MAX_EVIDENCE_EXAMPLES
        )
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[hits[is_evidence]],
                cosines[is_evidence].clip(max=1),
                self._labels[hits[is_evidence]],
            ],
            ["doc_id", "similarity", "label"],
        )
        return [
            scores * (hits[:, 0] >= 0),
            cues,
            build_list_array(evidence, is_evidence.sum(axis=1)),
        ]

    def _vote(self, hits: np.ndarray, cosines: np.ndarray) -> np.ndarray:
        weights = 1 / (1 - cosines + DISTANCE_FLOOR) ** 2
        return (weights * self._labels[hits]).sum(axis=1) / weights.sum(axis=1)


@dataclass(frozen=True)
class Examples:
    """A sample of labelled documents, stored as sparse `counts` over the vocabulary `words`.

    `stands_for` is the sample weight: the number of labelled rows each example represents. Examples
    are sorted by label, most frequent word and id, so that each index block holds similar texts.
    """

    ids: np.ndarray
    labels: np.ndarray
    stands_for: np.ndarray
    words: pa.Array
    counts: SparseRows

    @classmethod
    def draw(
        cls, docs: DataFrame, labels: DataFrame, limit: int, max_bytes: int
    ) -> "Examples":
        """Sample examples, dropping near-duplicates, which would turn all their words into cues."""
        valid_labels = get_valid_labels(docs, labels)
        label_counts = valid_labels.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        clean_quota = min(label_counts[0], max(limit // 2, limit - label_counts[1]))
        clean, toxic = (
            bounded_sample(
                valid_labels.filter(F.col("label") == label),
                "doc_id",
                n,
                label_counts[label],
            )
            for label, n in enumerate([clean_quota, limit - clean_quota])
        )
        labelled = docs.select("doc_id", "text").join(
            F.broadcast(clean.union(toxic)), "doc_id"
        )
        schema = (
            "min_hash bigint, words array<string>, counts array<int>, n_bytes bigint"
        )
        features = materialize(
            map_texts(
                labelled, _extract_text_features, schema, keep=["doc_id", "label"]
            )
        )

        key = F.struct(
            "doc_id", F.xxhash64("words", "counts").alias("content"), "n_bytes"
        )
        deduplicated = features.groupBy("min_hash", "label").agg(
            F.min(key).alias("key")
        )
        cumulative_bytes = F.sum("key.n_bytes").over(
            Window.orderBy(hash_uniform("key.doc_id", 1), "key")
        )
        within_budget = deduplicated.select(
            "key", cumulative_bytes.alias("total")
        ).filter(F.col("total") <= max_bytes)
        selected = features.withColumn("key", key).join(
            F.broadcast(within_budget), "key", "left_semi"
        )
        top_word = (
            "get(words, int(array_position(counts, array_max(counts))) - 1) AS top_word"
        )
        rows = selected.selectExpr("key.*", "label", "words", "counts", top_word)
        rows = rows.dropDuplicates(["doc_id", "content"])
        sort_keys = [
            (name, "ascending") for name in ("label", "top_word", "doc_id", "content")
        ]
        return cls.of(rows.toArrow().sort_by(sort_keys), np.array(label_counts))

    @classmethod
    def of(cls, table: pa.Table, label_counts: np.ndarray) -> "Examples":
        """Build examples from a table of `doc_id`, `label`, `words` and `counts`.

        `label_counts` holds the number of rows per label before sampling.
        """
        labels = table["label"].to_numpy()
        flat_words = pc.list_flatten(table["words"])
        words = flat_words.unique().sort().cast(pa.large_string())
        row_indices = parent_indices(pc.list_value_length(table["words"]).to_numpy())
        entries = (
            pc.index_in(flat_words, words).to_numpy(),
            pc.list_flatten(table["counts"]).to_numpy(),
        )
        sample_weights = label_counts[labels] / np.bincount(labels)[labels]
        counts = SparseRows(len(table), row_indices, *entries)
        return cls(table["doc_id"].to_numpy(), labels, sample_weights, words, counts)

    def lifts(self) -> np.ndarray:
        """Return each word's lift, computed from the Wilson lower bound of its toxic rate."""
        n, z = np.bincount(self.counts.terms), CONFIDENCE
        n_toxic = np.bincount(self.counts.terms, self.labels[self.counts.rows])
        margin = z * np.sqrt(n_toxic * (1 - n_toxic / n) + z * z / 4)
        base_rate = self.labels.sum() / (len(self.labels) + 1)
        return ((n_toxic + z * z / 2 - margin) / (n + z * z) - base_rate).clip(0) / (
            1 - base_rate
        )


def count_words(texts: pa.Array) -> tuple[pa.Array, SparseRows]:
    """Return the sorted vocabulary of `texts` and a sparse matrix of word counts per text."""
    words = tokenize_words(texts)
    encoded = pc.dictionary_encode(words.values)
    order = pc.sort_indices(encoded.dictionary).to_numpy().astype(np.int64)
    ranks = np.empty_like(order)
    ranks[order] = np.arange(len(order))
    pairs = (
        parent_indices(words.value_lengths().to_numpy()) << 32
        | ranks[encoded.indices.to_numpy()]
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return encoded.dictionary.take(order), SparseRows(
        len(texts), pairs >> 32, pairs % 2**32, counts
    )


def _extract_text_features(texts: pa.Array) -> list[np.ndarray | pa.Array]:
    """Return each text's MinHash, distinct words, word counts and their size in bytes."""
    shingles, sizes = compute_shingle_sets(texts, 5)
    min_hashes = np.append(shingles.view(np.int64), 0)[
        lengths_to_offsets(sizes)[:-1]
    ] * (sizes > 0)
    words, counts = count_words(texts)
    flat_words = words.take(counts.terms)
    lengths = np.bincount(counts.rows, minlength=len(texts))
    n_bytes = np.bincount(
        counts.rows, pc.binary_length(flat_words).to_numpy() + POSTING_BYTES, len(texts)
    )
    columns = flat_words.cast(pa.string()), pa.array(counts.weights, pa.int32())
    return [
        min_hashes,
        *(build_list_array(column, lengths) for column in columns),
        n_bytes.astype(int),
    ]


def _count_document_frequencies(docs: DataFrame, words: pa.Array) -> np.ndarray:
    """Return the document frequency of each word, followed by the total row count."""
    get_vocabulary = cache_per_worker(docs.sparkSession, lambda: words)
    n_words = len(words)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        totals = np.zeros(n_words + 1, np.int64)
        for batch in split_text_batches(batches):
            batch_words, counts = count_words(batch["text"])
            term_ids = (
                pc.index_in(batch_words, get_vocabulary()).fill_null(-1).to_numpy()
            )
            totals[term_ids[term_ids >= 0]] += np.bincount(counts.terms)[term_ids >= 0]
            totals[-1] += len(batch)
        return totals

    return sum_over_partitions(
        limit_arrow_batch_size(docs).select(sanitized_text()),
        count_partition,
        n_words + 1,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)


def _fit_platt_scaling(
    votes: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, float]:
    """Return the Platt scaling slope and intercept; the slope is never negative."""
    n_clean, n_toxic = np.bincount(labels, weights, 2)
    intercept_only = 0.0, float(np.log((n_toxic + 1) / (n_clean + 1)))
    if not n_clean or not n_toxic:
        return intercept_only
    targets = np.where(labels, (n_toxic + 1) / (n_toxic + 2), 1 / (n_clean + 2))
    features = np.stack([votes, np.ones(len(votes))])
    ridge, params = 1e-3 * np.eye(2), np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(params @ features)
        gradient = features @ (weights * (probs - targets)) + ridge @ params
        hessian = (features * weights * probs * (1 - probs)) @ features.T + ridge
        step = np.linalg.solve(hessian, gradient)
        params -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            break
    return tuple(params) if params[0] > 0 else intercept_only
