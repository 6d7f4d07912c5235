"""Job entry points that run the operators on a folder of corpus tables with production settings."""

import logging
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from cardmart.llm import (
    decontamination,
    exact_dedup,
    language_id,
    mixing,
    near_dedup,
    pseudonyms,
    quality,
    substring_dedup,
    suffix_dedup,
    toxicity,
)
from cardmart.llm.corpus import read_corpus
from cardmart.llm.training import held_out

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.5

PSEUDONYM_KEY_SETTING = "spark.cardmart.pseudonym.secret"
_DEMO_KEY = "trial key that protects nothing"

_N_REMOVED_EXPR = (
    "aggregate(removed, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
)

_log = logging.getLogger(__name__)


def pseudonymize_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the PII in every document with format-preserving pseudonyms.

    The key is read from the Spark config spark.cardmart.pseudonym.secret. If it is unset, a public
    demo key is used and anyone can reverse the pseudonymization.
    """
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, None)
    if not key:
        _log.warning(
            "%s is not set, so these pseudonyms are not secret", PSEUDONYM_KEY_SETTING
        )
    return pseudonyms.pseudonymize(read_corpus(spark, folder), key or _DEMO_KEY)


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of every document and web page.

    Each row has either a ``doc_id`` or a ``page_id``. The text model is trained on the documents
    that are not held out.
    """
    docs = read_corpus(spark, folder)
    model = language_id.fit_text_model(docs.filter(~held_out()))
    pages = language_id.identify_page_languages(
        read_corpus(spark, folder, "pages"), model
    )
    combined = language_id.identify_document_languages(docs, model).unionByName(
        pages, allowMissingColumns=True
    )
    return combined.select("doc_id", *pages.columns)


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report which benchmark items each document overlaps."""
    return decontamination.flag_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    )


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that differ only in whitespace and pick one to keep per group."""
    return exact_dedup.exact_duplicates(read_corpus(spark, folder))


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sample a mixture of the same size as the corpus with a more balanced source distribution."""
    return mixing.mix_sources(read_corpus(spark, folder)).select(
        "doc_id", "source", "epoch", "n_tokens", "weight", "position"
    )


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents at 0.75 Jaccard similarity of 5-word shingles, keeping each lowest id."""
    return near_dedup.near_duplicates(read_corpus(spark, folder))


def audit_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all duplicated 400-byte substrings and report removal statistics per document."""
    return suffix_dedup.remove_repeated_bytes(read_corpus(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        _N_REMOVED_EXPR,
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def audit_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-word passages seen in an earlier document and report statistics per document."""
    digest = arrow_udf(_digest_words, "string")(col("text").cast("binary"))
    return substring_dedup.remove_repeated_passages(read_corpus(spark, folder)).select(
        "doc_id", "n_words", expr(_N_REMOVED_EXPR), digest.alias("kept_sha256")
    )


def _digest_words(texts: pa.Array) -> pa.Array:
    """Return the SHA-256 of each whitespace-normalized text; using a regex is far slower."""
    digests = [
        sha256(b" ".join(text.split())).hexdigest() for text in texts.to_pylist()
    ]
    return pa.array(digests, pa.string())


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without held-out labels."""
    labels = read_corpus(spark, folder, "labels").filter(~held_out())
    return _with_prediction(
        toxicity.compute_toxicity_scores(read_corpus(spark, folder), labels),
        TOXICITY_THRESHOLD,
    )


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of high quality, training without held-out labels."""
    labels = read_corpus(spark, folder, "labels").filter(~held_out())
    return _with_prediction(
        quality.quality_scores(read_corpus(spark, folder), labels), QUALITY_THRESHOLD
    )


def _with_prediction(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    detail_cols = scores.drop("doc_id", "score").columns
    return scores.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, *detail_cols
    )
