"""Predefined queries, each applying one operator to a full table in a dataset folder.

Classifiers train on 80% of the labelled documents and flag the rest as `held_out`, so their output
can be used to evaluate performance on unseen data. The two queries that need a tokenizer package
import it lazily, so the others work without it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.llm.divergence import SourceAudit
from embedmill.llm.embedding_dedup import cluster_duplicate_embeddings
from embedmill.llm.jaccard import cluster_near_duplicates
from embedmill.llm.language import LanguageModel
from embedmill.llm.licenses import scan_licenses
from embedmill.llm.line_rules import LineRules
from embedmill.llm.mixing import SourceMixer
from embedmill.llm.quality import QualityModel
from embedmill.llm.tables import load, load_documents, get_tokenizer_path
from embedmill.llm.toxicity import ToxicityModel
from embedmill.llm.tree_search import TreeIndex
from embedmill.llm.vector_codes import VectorCoder, with_group_errors
from embedmill.scratch import create_scratch_folder


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality by a vote of its nearest labelled neighbours."""
    docs = load_documents(spark, folder)
    scores = QualityModel.fit(
        docs, _load_training_labels(spark, folder, "quality")
    ).score(docs)
    return scores.select("doc_id", _held_out(), "score", _prediction_column(0.3))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 matches by inner product for every 20th vector, using a k-means tree."""
    vectors = load(spark, folder, "embeddings")
    return TreeIndex(vectors).search(vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they round-trip to its text."""
    from embedmill.llm.sentence_pieces import SentencePieceTokenizer

    tokenizer = SentencePieceTokenizer(get_tokenizer_path("piece_bpe_32k.model"))
    return tokenizer.encode(load_documents(spark, folder))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.9 over three-word shingles."""
    return cluster_near_duplicates(
        load(spark, folder, "documents"), shingle_words=3, threshold=0.9
    )


SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE
words AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
                  len(words) AS n_words FROM words),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n_words - 2, 1)),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY 1),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY 1, 2),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 90 * (a.n + b.n - shared.n)),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id,
       (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's language from the corpus that parses it into the fewest phrases."""
    model = LanguageModel.fit(load(spark, folder, "documents").filter(~_held_out()))
    predictions = model.identify(load_documents(spark, folder))
    return predictions.select("doc_id", _held_out(), "lang_pred", "score")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix the sources with round-robin weights of 1, 2 and 3, capped at three epochs each."""
    mixer = SourceMixer(load_documents(spark, folder))
    return mixer.account(
        mixer.quotas(mixer.cyclic_weights(1, 2, 3), share=1, max_epochs=3)
    )


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as packed token ids and return each one's offset, length and checksum."""
    from embedmill.llm.token_files import read_token_files, write_token_files

    output_dir = create_scratch_folder(spark)
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        load(spark, folder, "documents"), output_dir, tokenizer_path, end_id=2
    )
    stored_tokens = read_token_files(spark, output_dir, as_bytes=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors with cosine similarity >= 0.95 and keep the first of each cluster."""
    return cluster_duplicate_embeddings(
        load(spark, folder, "embeddings"), threshold=0.95
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity, with the words and labelled examples that explain it."""
    docs = load_documents(spark, folder)
    scores = ToxicityModel.fit(
        docs, _load_training_labels(spark, folder, "toxic")
    ).score(docs)
    return scores.select(
        "doc_id", _held_out(), "score", _prediction_column(0.5), "cues", "evidence"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect documents that match a known license, and list the license notices in each one."""
    return scan_licenses(load_documents(spark, folder))


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Rank word distribution divergences between same-language sources, with the top terms."""
    return SourceAudit(load_documents(spark, folder), min_docs=3).report(n_terms=200)


SOURCE_DIVERGENCES_SQL = r"""
WITH
docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents),
words AS (
    SELECT doc, lang, source,
           unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM docs),
vocabulary AS (
    SELECT lang, term, count(*) AS lang_n FROM words GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
sources AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
    SELECT lang, source, term, lang_n, count(doc) AS n
    FROM sources JOIN vocabulary USING (lang) LEFT JOIN words USING (lang, source, term)
    GROUP BY ALL),
shares AS (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER own AS p,
              1 + 1000000000::HUGEINT * (lang_n + 1) // sum(lang_n + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
sums AS (
    SELECT lang, a.source, b.source AS item, sum((a.p - b.p) * (a.p - b.p) // b.p) AS value
    FROM shares a JOIN shares b USING (lang, term) GROUP BY ALL),
items AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(value, 0) AS value
    FROM sources JOIN (SELECT lang, source AS item FROM sources) USING (lang)
    LEFT JOIN sums USING (lang, source, item) WHERE source <> item
    UNION ALL
    SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value,
       row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM items QUALIFY part = 'pair' OR rank <= 200
"""


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Quantize each vector to eight codebook indices and report the error per row and label."""
    vectors = load(spark, folder, "embeddings")
    quantizer = VectorCoder.fit(
        vectors, n_parts=8, n_entries=16, iterations=6, scale=4096
    )
    encoded = with_group_errors(
        quantizer.encode(vectors, ["vec_id", "label"]), "label", "label_error"
    )
    codebooks_digest = F.lit(quantizer.digest).alias("codebooks_sha256")
    hex_code = F.lower(F.hex("code")).alias("code")
    return encoded.select("vec_id", hex_code, "error", "label_error", codebooks_digest)


def quality_rule_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Remove navigation, boilerplate and noisy lines, and report whether each document passes."""
    findings = LineRules().inspect(load_documents(spark, folder))
    return findings.withColumn("clean_crc32", F.crc32("clean_text")).drop("clean_text")


def _held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias(
        "held_out"
    )


def _prediction_column(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = load(spark, folder, "labels").filter(~_held_out())
    return labels.select("doc_id", F.col(label_col).alias("label"))
