"""Approximate aggregations: each task shuffles a fixed-size sketch instead of raw keys or values.

Sketches are merged in two stages, first per batch of input partitions, so that no single task has
to merge the sketches from every task of a very large scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    lit,
)

from cardmart.operators.cleaning import with_pushdown_barrier
from cardmart.operators.star import filter_purchases, join_dimension_attributes
from cardmart.schema import MONEY
from cardmart.session import default_settings, materialize
from cardmart.warehouse import Warehouse

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_HLL_PRECISION_BITS = 14
# This KLL sketch size keeps the normalized rank error below about 0.04%.
_QUANTILE_SKETCH_SIZE = 8192
_PARTITIONS_PER_MERGE = 512
# By default, a task with more than 128 groups falls back from hash to sort-based aggregation.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048"
}


def _build_partial_sketches(
    df: DataFrame, group_cols: Sequence[str], **sketches: Column
) -> DataFrame:
    """Aggregate ``qtd_compras`` and the named sketches per group and batch of input partitions."""
    partition_batch = expr(f"spark_partition_id() div {_PARTITIONS_PER_MERGE} AS _run")
    sketch_aggs = (sketch.alias(name) for name, sketch in sketches.items())
    partial_df = df.groupBy(*group_cols, partition_batch).agg(
        count("*").alias("qtd_compras"), *sketch_aggs
    )
    with default_settings(df.sparkSession, _SKETCH_AGG_SETTINGS):
        return materialize(partial_df, "sketches")


def approx_distinct_counts(warehouse: Warehouse) -> DataFrame:
    """Estimate distinct cards and merchants per category and month, per category, and overall.

    The fact table is sketched once at monthly grain; the two coarser levels union those sketches.
    """
    group_cols = ["nome_categoria", "ano", "mes"]
    sketches_df = _build_partial_sketches(
        join_dimension_attributes(
            warehouse, filter_purchases(warehouse.fact), group_cols
        ),
        group_cols,
        cards=hll_sketch_agg("id_titular", _HLL_PRECISION_BITS),
        merchants=hll_sketch_agg("id_estabelecimento", _HLL_PRECISION_BITS),
    )
    level_sql = """CASE WHEN grouping(mes) = 0 THEN 'mes'
                    WHEN grouping(nome_categoria) = 0 THEN 'categoria'
                    ELSE 'total' END"""
    rollup_df = sketches_df.groupingSets(
        [group_cols, ["nome_categoria"], []], *group_cols
    ).agg(
        expr(level_sql).alias("nivel"),
        F.sum("qtd_compras").alias("qtd_compras"),
        hll_sketch_estimate(hll_union_agg("cards")).alias("qtd_cartoes"),
        hll_sketch_estimate(hll_union_agg("merchants")).alias("qtd_estabelecimentos"),
    )
    return rollup_df.select(
        "nivel", *group_cols, "qtd_compras", "qtd_cartoes", "qtd_estabelecimentos"
    )


def approx_ticket_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate the median, 90th and 99th percentile purchase amount per category and year.

    Amounts are sketched as integer cents, so every estimate is an exact amount from the input.
    """
    group_cols = ["nome_categoria", "ano"]
    purchases_df = join_dimension_attributes(
        warehouse, filter_purchases(warehouse.fact), group_cols
    )
    cents_sketch = kll_sketch_agg_bigint(
        expr("bigint(valor_brl * 100)"), _QUANTILE_SKETCH_SIZE
    )

    def estimate_percentile(percent: int) -> Column:
        quantile_sql = f"kll_sketch_get_quantile_bigint(kll_merge_agg_bigint(cents), {percent / 100}D)"
        return expr(f"{quantile_sql} * 0.01").cast(MONEY).alias(f"p{percent}")

    grouped = _build_partial_sketches(
        purchases_df, group_cols, cents=cents_sketch
    ).groupBy(*group_cols)
    return grouped.agg(
        F.sum("qtd_compras").alias("qtd_compras"),
        *map(estimate_percentile, (50, 90, 99)),
    )


def approx_frequent_merchants(
    clean_df: DataFrame, min_share: float = 0.002
) -> DataFrame:
    """Find merchants with at least ``min_share`` of all purchases, without grouping by merchant.

    In a single scan, a frequent-items sketch estimates each share to within a fifth of
    ``min_share``. The threshold is lowered by more than that error, so there are no false negatives,
    but merchants just below ``min_share`` may be included.
    """
    max_items_tracked = math.ceil(15 / min_share)
    share_threshold = 0.75 * min_share
    visits_sketch = expr(
        f"approx_top_k_accumulate(nome_estabelecimento, {max_items_tracked})"
    )
    combine_sql = f"approx_top_k_combine(visits, {max_items_tracked})"
    return (
        _build_partial_sketches(
            filter_purchases(with_pushdown_barrier(clean_df, "valor_brl")),
            [],
            visits=visits_sketch,
        )
        # Without a grouping key, Spark would try to combine zero sketches in empty partitions.
        .groupBy(lit("all"))
        .agg(
            F.sum("qtd_compras").alias("total_compras"),
            expr(
                f"approx_top_k_estimate({combine_sql}, {math.ceil(2 / share_threshold)}) AS leaders"
            ),
        )
        .selectExpr(
            "inline(leaders) AS (nome_estabelecimento, qtd_visitas)", "total_compras"
        )
        .filter(col("qtd_visitas") >= col("total_compras") * share_threshold)
    )
