"""Build a training mixture from raw documents in five stages, materializing each stage's output."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.llm import decontamination, exact_dedup, language_id, mixing, near_dedup
from cardmart.llm.corpus import read_corpus, stored


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not confidently identified as a corpus language."""
    return language_id.filter_by_language(docs, language_id.fit_text_model(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of near-duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any item of the benchmark in ``sf_dir``."""
    return decontamination.drop_contaminated(
        docs, read_corpus(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to the same token count, downsampling large sources and upsampling small ones."""
    return mixing.mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_duplicates),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``; each reads the previous one's Parquet output.

    See each stage's operator for how it handles null, empty and duplicate rows, empty tables and
    extra columns.
    """

    @stored
    def stage_output(docs: DataFrame, stage) -> DataFrame:
        return stage(spark, docs, sf_dir)

    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = stage_output(docs, stage)
    return docs
