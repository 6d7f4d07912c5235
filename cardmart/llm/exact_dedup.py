"""Exact deduplication that handles heavy hitters separately to avoid skew.

Misra-Gries summaries identify candidate hot digests. Their exact counts and canonical documents are
broadcast, so their duplicates are resolved map-side. Every other group holds at most
``1 / (counters + 1)`` of the rows and can be shuffled to a single task without skew.
"""

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    isnull,
    length,
    lit,
    regexp_replace,
    row_number,
    sha2,
    struct,
    to_json,
    when,
)

from cardmart.llm.corpus import WHITESPACE_PATTERN, deduplicate_by_id
from cardmart.session import (
    materialize,
    materialize_summary,
    get_shuffle_partitions,
    repartition_small_scan,
)

# Counters per shuffle partition. Limits each shuffled group to a quarter of an average partition.
_COUNTERS_PER_PARTITION = 4


def exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Group exact duplicates and identify the document to keep from each group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per document.
    Texts are compared with ASCII whitespace removed, so null, empty and blank texts form one group.
    The text with the most code points is kept, with ties broken by the smallest id. Rows that share
    an id count once, and rows with a null id are excluded. ``counters`` sets the summary size and
    therefore the maximum number of broadcast rows; it does not affect the result.
    """
    docs_with_id = repartition_small_scan(
        deduplicate_by_id(docs.select("doc_id", "text").filter("doc_id IS NOT NULL"))
    )
    digests = materialize(docs_with_id.select("doc_id", *_digest_and_rank()), "digests")
    joined = digests.join(
        _aggregate_hot_digests(digests, counters), "text_sha256", "left"
    )

    digest_window = Window.partitionBy("text_sha256")
    cold_rows = joined.filter("winner IS NULL").withColumns(
        {
            "winner": F.min("rank").over(digest_window),
            "group_size": count("*").over(digest_window),
        }
    )
    resolved = joined.filter("winner IS NOT NULL").unionByName(cold_rows)
    return resolved.selectExpr(
        "doc_id",
        "winner.doc_id AS keep_id",
        "group_size",
        "rank = winner AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Keep one row per text, chosen as in ``exact_duplicates``, preserving all columns.

    If no row in a group has an id, one of its null-id rows is kept. Other null-id rows are dropped.
    """
    rows = deduplicate_by_id(docs).select(struct("*").alias("row"), *_digest_and_rank())
    digests = materialize(rows.drop("row"), "digests")
    candidates = rows.join(
        _aggregate_hot_digests(digests, counters), "text_sha256", "left"
    ).filter("winner IS NULL OR rank = winner")
    tie_breaker = when(col("rank.unnamed"), to_json("row"))
    row_num = row_number().over(
        Window.partitionBy("text_sha256").orderBy("rank", tie_breaker)
    )
    return (
        candidates.select("row", row_num.alias("place"))
        .filter("place = 1")
        .select("row.*")
    )


def find_heavy_hitters(df: DataFrame, counters: int) -> DataFrame:
    """Return up to ``counters`` candidate heavy hitters from a single string column.

    The result includes every value that occurs in more than ``1 / (counters + 1)`` of the rows.
    Per-partition summaries are merged by summing their counters and keeping the largest (Agarwal
    et al., "Mergeable summaries", 2012).
    """
    summaries = df.mapInArrow(
        partial(_summarize_partition, counters), "value string, n bigint"
    )
    merged = summaries.groupBy("value").agg(F.sum("n").alias("n"))
    return (
        merged.orderBy(desc("n"), "value").limit(counters).drop("n").toDF(*df.columns)
    )


def _digest_and_rank() -> tuple[Column, Column]:
    """Return the normalized text's digest and a sort key that orders the row to keep first."""
    text = coalesce("text", lit(""))
    rank = struct(
        isnull("doc_id").alias("unnamed"), (-length(text)).alias("shortness"), "doc_id"
    )
    return sha2(regexp_replace(text, WHITESPACE_PATTERN, ""), 256).alias(
        "text_sha256"
    ), rank.alias("rank")


def _aggregate_hot_digests(digests: DataFrame, counters: int | None) -> DataFrame:
    """Return the exact count and minimum rank of each repeated hot digest, hinted for broadcast."""
    counters = counters or _COUNTERS_PER_PARTITION * get_shuffle_partitions(
        digests.sparkSession
    )
    hot_digests = find_heavy_hitters(digests.select("text_sha256"), counters)
    groups = (
        digests.join(broadcast(hot_digests), "text_sha256", "left_semi")
        .groupBy("text_sha256")
        .agg(F.min("rank").alias("winner"), count("*").alias("group_size"))
    )
    return broadcast(
        materialize_summary(groups.filter("group_size > 1"), "heavy-groups")
    )


def _summarize_partition(
    counters: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    summary = Counter()
    for batch in batches:
        summary.update(batch.column(0).to_pylist())
        if len(summary) > counters:
            cutoff = heapq.nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {value: n - cutoff for value, n in summary.items() if n > cutoff}
            )
    if summary:
        yield pa.record_batch({"value": list(summary), "n": list(summary.values())})
