"""Five-stage pipeline that turns raw documents into the token ids of a training mix.

Each stage takes a session, the previous stage's output, and the table directory. All stages but
the last preserve the input columns, regardless of their names. Each result is checkpointed as
Parquet under `spark.checkpoint.dir` and read back, so losing an executor only reruns tasks of the
current stage. Empty input produces empty output. Only the last stage requires the sentencepiece
package, which it imports lazily.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill.llm.jaccard import deduplicate_by_jaccard
from embedmill.llm.language import LanguageModel
from embedmill.llm.mixing import SourceMixer
from embedmill.llm.tables import load, load_documents, get_tokenizer_path
from embedmill.llm.toxicity import ToxicityModel
from embedmill.scratch import stage

MIN_LANGUAGE_SCORE = 0.5
TOXICITY_THRESHOLD = 0.5
SOURCE_WEIGHTS = (1, 2, 3)

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the languages in the `lang` column.

    Null texts and texts without letters are dropped. A null `lang` is filled with the detected
    language. If no document has both a `lang` and letters, there is no training data, so the input
    is returned unchanged and a warning is logged. Ties between languages are broken by code point
    order and score at most 0.5. Texts are never truncated, and duplicate rows are kept or dropped
    together.
    """
    model = LanguageModel.fit(docs)
    if not model.corpora:
        log.warning(
            "no document has a language to learn from, so none is rejected for its own"
        )
        return docs
    return model.keep_identified(docs, MIN_LANGUAGE_SCORE)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability of at least 0.5.

    If no document is labeled toxic, all are kept. Null texts and texts without words are always
    kept. Texts are never truncated, and duplicate rows are kept or dropped together. Null labels
    are ignored.
    """
    labels = load(spark, sf_dir, "labels").select(
        "doc_id", F.col("toxic").alias("label")
    )
    return ToxicityModel.fit(docs, labels).keep_clean(docs, TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by Jaccard similarity of five-word shingles, keeping each cluster's smallest id.

    The 0.8 threshold is inclusive. Among rows that share an id, one is kept deterministically.
    Null texts, texts without words and rows without an id never match and are kept. Texts are
    never truncated.
    """
    return deduplicate_by_jaccard(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, targeting the same total word count.

    Each document appears zero to three times. Null is a separate source that sorts last, and a
    null text counts as zero words. Documents are sampled whole, in order of their id hash, so
    duplicate rows appear equally often.
    """
    mixer = SourceMixer(docs)
    return mixer.mix(
        mixer.quotas(mixer.cyclic_weights(*SOURCE_WEIGHTS), share=1, max_epochs=3)
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the SentencePiece ids of each row, and whether they round-trip to the original text.

    Every row, including duplicates, is encoded without truncation. A null or empty text has no
    ids, and ties between segmentations are broken as in the sentencepiece package.
    """
    from embedmill.llm.sentence_pieces import SentencePieceTokenizer

    # Earlier stages have grown the executor heaps, leaving less memory for the Python workers.
    limits = {"batch_bytes": 1 << 20, "cache_bytes": 10 << 20}
    return SentencePieceTokenizer(
        get_tokenizer_path("piece_bpe_32k.model"), **limits
    ).encode(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, deduplicate, mix and tokenize the documents in a table directory."""
    docs = load_documents(spark, sf_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
