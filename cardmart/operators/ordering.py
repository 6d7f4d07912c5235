"""Row numbers, running totals and quantiles without sorting a whole table or group in one task.

Rows are range-partitioned and each partition is processed independently. Offsets from preceding
partitions are then applied from a summary with at most two rows per partition. Range bounds are
sampled, so the partitioned rows are materialized before they are read a second time.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    col,
    count,
    inline,
    lag,
    last,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from cardmart.operators.joins import lookup
from cardmart.session import materialize, materialize_unless_small

SortOrder = Sequence[Column | str]


def to_sort_columns(order_by: SortOrder) -> list[Column]:
    """Convert sort keys to columns, treating a column name as ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def assign_surrogate_keys(
    df: DataFrame, order_by: SortOrder, id_column: str, after: int = 0
) -> DataFrame:
    """Assign consecutive ids starting at ``after + 1``. The sort order must have no ties."""
    sort_columns = to_sort_columns(order_by)
    sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    position_columns = {
        "_slice": spark_partition_id(),
        "_serial": monotonically_increasing_id(),
    }
    numbered_df = materialize(sorted_df.withColumns(position_columns), "numbered")

    # Serials are consecutive within a partition, so one offset per partition converts them to ids.
    partition_stats = sorted(
        numbered_df.groupBy("_slice").agg(F.min("_serial"), count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    next_id = after + 1
    for partition_id, first_serial, row_count in partition_stats:
        offsets[partition_id] = next_id - first_serial
        next_id += row_count
    offsets_sql = ", ".join(f"{offset}L" for offset in offsets)
    return numbered_df.selectExpr(
        f"_serial + array({offsets_sql})[_slice] AS {id_column}", *df.columns
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    totals: Mapping[str, str],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative sums within each group, which may be as large as the table itself.

    ``totals`` maps each output column to the expression to sum up to and including the current row;
    summing ``"1"`` gives row numbers. ``previous`` maps each output column to a source column to
    lag by one row. The sort order must have no ties within a group.
    """
    previous = previous or {}
    sort_columns = to_sort_columns(order_by)
    group_key = struct(*group_by) if group_by else lit(0)

    local_window = Window.partitionBy("_slice", *group_by).orderBy(*sort_columns)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    partitioned_df = df.repartitionByRange(*group_by, *sort_columns).withColumn(
        "_slice", spark_partition_id()
    )
    local_columns = {
        **{
            name: F.sum(F.expr(expr)).over(running_window)
            for name, expr in totals.items()
        },
        **{name: lag(source).over(local_window) for name, source in previous.items()},
        "_first": F.row_number().over(local_window) == 1,
        "_last": lead("_slice").over(local_window).isNull(),
        "_group": group_key,
    }
    local_totals_df = materialize(partitioned_df.withColumns(local_columns), "running")
    if local_totals_df.filter("_slice > 0").isEmpty():
        return local_totals_df.select(*df.columns, *totals, *previous)

    # Safe to broadcast: at most two rows per partition regardless of data size.
    offsets_df = _compute_partition_offsets(local_totals_df, list(totals), previous)
    global_exprs = {
        **{name: f"{name} + coalesce(_carried_{name}, 0)" for name in totals},
        **{name: f"if(_first, _carried_{name}, {name})" for name in previous},
    }
    return local_totals_df.join(
        broadcast(offsets_df), ["_slice", "_group"], "left"
    ).selectExpr(
        *df.columns, *(f"{expr} AS {name}" for name, expr in global_exprs.items())
    )


def _compute_partition_offsets(
    local_totals_df: DataFrame, totals: list[str], previous: Mapping[str, str]
) -> DataFrame:
    """Compute the sums and lag values carried into each partition from preceding partitions.

    Covers only each partition's first and last groups, since no other group can span partitions.
    """
    group_end = struct("_group", *totals, *dict.fromkeys(previous.values()))
    boundaries_df = (
        local_totals_df.filter("_last")
        .groupBy("_slice")
        .agg(array_distinct(array(F.min(group_end), F.max(group_end))).alias("_ends"))
        .select("_slice", inline("_ends"))
    )
    group_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    aggregations = {name: F.sum(name) for name in totals}
    aggregations.update({name: last(source) for name, source in previous.items()})
    offset_columns = (
        agg.over(preceding_window).alias(f"_carried_{name}")
        for name, agg in aggregations.items()
    )
    return boundaries_df.select("_slice", "_group", *offset_columns)


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``posicao``.

    Spark also applies the limit before the shuffle, so each task sends at most ``n`` rows per group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_by).orderBy(*to_sort_columns(order_by))
    )
    return df.withColumn("posicao", row_number).filter(col("posicao") <= n)


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Compute nearest-rank quantiles: for each q, the value at rank ceil(q * n) in a group of n.

    Only the histogram of distinct values is sorted. Group keys and values must not be null.
    """
    histogram_df = df.groupBy(*group_by, value_column).count()
    cumulative_df = with_running_totals(
        histogram_df, group_by, [value_column], {"_reached": "count"}
    )
    group_sizes_df = cumulative_df.groupBy(*group_by).agg(F.sum("count").alias("_size"))
    rank_conditions = (
        f"_reached * {q.denominator} >= _size * {q.numerator}"
        for q in quantiles.values()
    )
    quantile_aggs = (
        F.expr(f"min({value_column}) FILTER (WHERE {condition})")
        for condition in rank_conditions
    )
    joined_df = lookup(
        cumulative_df, materialize_unless_small(group_sizes_df, "group-sizes"), group_by
    )
    return joined_df.groupBy(*group_by).agg(*quantile_aggs).toDF(*group_by, *quantiles)
