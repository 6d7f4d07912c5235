"""The corpus tables, and the steps on documents that several operators share."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, to_json, xxhash64

from cardmart.session import (
    default_settings,
    materialize_summary,
    create_scratch_folder,
    scratch_scope,
    repartition_small_scan,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
}

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """The file or folder ``<folder>/<table>.parquet`` under the table's declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{folder}/{table}.parquet")


def text_bytes() -> Column:
    """The ``text`` column as UTF-8 bytes, empty where it is null."""
    return coalesce(col("text").cast("binary"), lit(b"")).alias("text")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Of the rows that share an id, keep the one with the greatest text. Null ids all stay.

    Only the ids are shuffled unless one of them does repeat.
    """
    named = docs.filter("doc_id IS NOT NULL")
    if named.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rows = named.select("doc_id", "text", struct("*").alias("row"))
    chosen = max_by("row", struct("text", to_json("row"))).alias("row")
    return (
        rows.groupBy("doc_id")
        .agg(chosen)
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Each document that has an id, once: its ``doc_id`` and its ``text`` as bytes."""
    rows = deduplicate_by_id(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"))
    return repartition_small_scan(
        rows.select(col("doc_id").cast("bigint"), text_bytes())
    )


def row_key(docs: DataFrame) -> Column:
    """Tells rows apart by id and text, and can be joined on even where those are null."""
    return struct(docs["doc_id"].cast("bigint"), xxhash64(docs["text"])).cast(
        "struct<doc_id: bigint, text_hash: bigint>"
    )


def exclude_keys(docs: DataFrame, key: Column, unwanted: DataFrame) -> DataFrame:
    """The rows whose key is not in the only column of ``unwanted``, with all their columns."""
    keys = materialize_summary(unwanted.toDF("key"), "unwanted")
    return docs.join(keys, key == keys["key"], "left_anti")


def stored(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step write its result to shared storage and then free all the disk that it used.

    Its intermediate tables go when it ends, and each shuffle as soon as its query has ended.
    """

    @wraps(step)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        spark = rows.sparkSession
        folder = create_scratch_folder(spark, step.__name__.strip("_"))
        with scratch_scope(), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
            result = step(rows, *args, **kwargs)
            result.write.mode("append").parquet(folder)
        return spark.read.schema(result.schema).parquet(folder)

    return run
