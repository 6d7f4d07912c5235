"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    xxhash64,
)

from cardmart.schema import LINE_KEY
from cardmart.session import (
    get_broadcast_threshold,
    estimate_size_bytes,
    fits_broadcast,
    materialize,
    materialize_summary,
    get_shuffle_partitions,
)

# Fraction of rows sampled to detect hot keys. Affects only partitioning, never results.
_SKEW_SAMPLE_FRACTION = 0.01
_FREQUENT_KEYS = 10_000


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    null_safe: bool = False,
    probe: DataFrame | None = None,
    identity: Sequence[str] | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key; ``how`` is inner, left, semi or anti.

    A table within the broadcast threshold is broadcast. A larger one is shuffled, with each hot key
    salted across as many tasks as it needs. Pass ``probe`` to detect hot keys from a cheaper source
    of the same keys than ``rows``, and ``identity`` to derive salts from columns that distinguish
    the rows. With ``null_safe``, null keys match each other.
    """
    if fits_broadcast(table):
        return join_on(rows, broadcast(table), on, how, null_safe)

    hot_keys_df = broadcast(_find_hot_keys(rows if probe is None else probe, on))
    # Cast to a common type, because equal keys of different types can hash differently.
    key_hash = xxhash64(*(col(name).try_cast(dict(rows.dtypes)[name]) for name in on))

    def add_salt_bucket_count(df: DataFrame) -> DataFrame:
        tagged_df = df.withColumn("_key", key_hash).join(hot_keys_df, "_key", "left")
        return tagged_df.select(*df.columns, coalesce("_ways", lit(1)).alias("_ways"))

    row_hash = xxhash64(*identity) if identity else _deterministic_salt(rows)
    salted_df = add_salt_bucket_count(rows).withColumn("_salt", pmod(row_hash, "_ways"))
    replicated_df = add_salt_bucket_count(table).withColumn(
        "_salt", expr("explode(sequence(0L, _ways - 1))")
    )
    joined_df = join_on(
        salted_df.drop("_ways"),
        replicated_df.drop("_ways"),
        [*on, "_salt"],
        how,
        null_safe,
    )
    return joined_df.drop("_salt")


def lookup_frequent_first(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, *, probe: DataFrame
) -> DataFrame:
    """Run an inner or left ``lookup``, broadcasting frequent keys and shuffling only the rest.

    ``probe`` must contain every key in ``rows``, and ``rows`` should be cheap to scan twice.
    """
    if fits_broadcast(table):
        return lookup(rows, table, on, how)
    key_counts_df = probe.groupBy(*on).agg(F.count("*").alias("_uses"))
    frequent_df, is_complete = broadcast_most_used(
        materialize(table.join(key_counts_df, list(on)), "used-keys"), "_uses"
    )
    if is_complete:
        return rows.join(frequent_df, list(on), how)
    infrequent_df = lookup(
        rows.join(frequent_df, list(on), "left_anti"), table, on, how, probe=probe
    )
    return rows.join(frequent_df, list(on)).unionByName(infrequent_df)


def with_key_totals(
    rows: DataFrame, on: Sequence[str], aggregations: Mapping[str, Column]
) -> DataFrame:
    """Add per-key aggregates to each row with a single shuffle of the rows.

    Rows with hot keys skip the shuffle and get their aggregates through a broadcast join.
    """
    hot_keys_df = _find_hot_keys(rows, on)
    window_columns = {
        name: agg.over(Window.partitionBy(*on)) for name, agg in aggregations.items()
    }
    if hot_keys_df.isEmpty():
        return rows.withColumns(window_columns)
    is_hot = xxhash64(*on) == col("_key")
    skewed_df, non_skewed_df = (
        rows.join(broadcast(hot_keys_df), is_hot, how) for how in ("semi", "anti")
    )
    hot_totals_df = skewed_df.groupBy(*on).agg(
        *(agg.alias(name) for name, agg in aggregations.items())
    )
    hot_totals_df = broadcast(materialize_summary(hot_totals_df, "hot-totals"))
    joined_df = join_on(skewed_df, hot_totals_df, on, "inner", null_safe=True)
    return non_skewed_df.withColumns(window_columns).unionByName(joined_df)


def broadcast_most_used(table: DataFrame, count_column: str) -> tuple[DataFrame, bool]:
    """Return a broadcast of the top rows by ``count_column``, and whether it includes every row.

    The broadcast omits ``count_column``. It holds as many rows as fit within the broadcast
    threshold, and always enough that no remaining row is frequent enough to skew a task. Only the
    distinct counts are collected to the driver; their number is about the square root of their sum.
    """
    spark = table.sparkSession
    rows = table.drop(count_column)
    histogram = dict(
        sorted(table.groupBy(count_column).count().collect(), reverse=True)
    )
    rows_within_threshold = (
        sum(histogram.values())
        * get_broadcast_threshold(spark)
        // max(1, estimate_size_bytes(rows))
    )
    max_rows = max(
        rows_within_threshold, _FREQUENT_KEYS + 4 * get_shuffle_partitions(spark)
    )
    for count, cumulative_rows in zip(histogram, accumulate(histogram.values())):
        if cumulative_rows > max_rows:
            return (
                broadcast(table.filter(col(count_column) > count).drop(count_column)),
                False,
            )
    return broadcast(rows), True


def _deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that depends only on the row, so task retries send it to the same partition.

    Hashes only the row identifier when there is one, so other columns can still be pruned.
    """
    for id_columns in (["id_transacao"], LINE_KEY):
        if set(id_columns) <= set(rows.columns):
            return xxhash64(*id_columns)
    return xxhash64(*rows.columns)


def _find_hot_keys(rows: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the hash and the number of salt buckets for each hot key.

    A key is hot when it has more than a quarter of an average partition's rows, so there are fewer
    than four hot keys per shuffle partition regardless of data size.
    """
    total_buckets = 4 * get_shuffle_partitions(rows.sparkSession)
    sampled_keys_df = rows.select(xxhash64(*on).alias("_key")).sample(
        _SKEW_SAMPLE_FRACTION, seed=0
    )
    key_counts_df = sampled_keys_df.groupBy("_key").count()
    salt_buckets = ceil(
        col("count") * total_buckets / key_counts_df.select(F.sum("count")).scalar()
    )
    hot_keys_df = key_counts_df.select("_key", salt_buckets.alias("_ways")).filter(
        "_ways > 1"
    )
    return materialize_summary(hot_keys_df, "hot-keys")


def join_on(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on identically named columns, keeping one copy of each join key."""
    if not null_safe:
        return rows.join(table, list(on), how)
    key_aliases = {name: f"_their_{name}" for name in on}
    condition = expr(
        " AND ".join(
            f"{left_key} <=> {right_key}" for left_key, right_key in key_aliases.items()
        )
    )
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
