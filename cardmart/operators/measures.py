"""BI model measures for arbitrary groupings and slicers.

These follow BI client semantics, unlike the reports: fact rows with no matching dimension row are
kept with null attributes; values are not rounded; a measure with no qualifying rows is null,
including counts; and groups in which every requested measure is null are omitted. Without a
grouping, the result always has one row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, expr

from cardmart.functions.bitmasks import block_of, mask_of
from cardmart.functions.money import money_sum, safe_divide
from cardmart.operators.star import (
    Slicers,
    build_slicer_predicate,
    slice_warehouse,
    aggregate_totals,
    join_dimension_attributes,
)
from cardmart.schema import CATEGORY
from cardmart.warehouse import Warehouse

SPEND_MEASURES = ("total_gasto", "qtd_compras", "ticket_medio")
MEASURES = (*SPEND_MEASURES, "total_estornos")
DATE_HIERARCHY = ("ano", "trimestre", "mes", "dia")

_MEASURE_FILTERS = {
    **dict.fromkeys(SPEND_MEASURES, "valor_brl > 0"),
    "total_estornos": "valor_brl < 0",
}


def spend_measures(
    warehouse: Warehouse,
    group_by: Sequence[str] = (),
    slicers: Slicers | None = None,
    measures: Sequence[str] = MEASURES,
) -> DataFrame:
    """Compute spend, purchase count, average ticket and credits per group, or a subset of them."""
    predicate = " OR ".join(sorted({_MEASURE_FILTERS[name] for name in measures}))
    fact_df = slice_warehouse(warehouse, slicers).fact.filter(predicate)
    totals_df = aggregate_totals(warehouse, fact_df, group_by, keep_orphans=True)
    return totals_df.withColumn(
        "ticket_medio", safe_divide("total_gasto", "qtd_compras")
    ).select(*group_by, *measures)


def total_spend(
    warehouse: Warehouse, group_by: Sequence[str] = (), slicers: Slicers | None = None
) -> DataFrame:
    """Sum the positive amounts."""
    return spend_measures(warehouse, group_by, slicers, ["total_gasto"])


def average_ticket(
    warehouse: Warehouse, group_by: Sequence[str] = (), slicers: Slicers | None = None
) -> DataFrame:
    """Average the positive amounts."""
    return spend_measures(warehouse, group_by, slicers, ["ticket_medio"])


def purchase_count(
    warehouse: Warehouse, group_by: Sequence[str] = (), slicers: Slicers | None = None
) -> DataFrame:
    """Count the lines with a positive amount."""
    return spend_measures(warehouse, group_by, slicers, ["qtd_compras"])


def total_credits(
    warehouse: Warehouse, group_by: Sequence[str] = (), slicers: Slicers | None = None
) -> DataFrame:
    """Sum the negative amounts, including bill payments."""
    return spend_measures(warehouse, group_by, slicers, ["total_estornos"])


def category_share(
    warehouse: Warehouse,
    group_by: Sequence[str] = CATEGORY.key,
    slicers: Slicers | None = None,
    *,
    subtotals: bool = False,
) -> DataFrame:
    """Compute spend as a share of all categories under the same non-category groups and slicers.

    A category slicer filters only the numerator. With ``subtotals``, each group of non-category
    attributes also gets a subtotal row, with a null category, covering its selected categories.
    """
    slicers = dict(slicers or {})
    category_slicers = {
        name: slicers.pop(name) for name in CATEGORY.attributes if name in slicers
    }
    non_category_columns = [
        name for name in group_by if name not in CATEGORY.attributes
    ]

    category_spend_df = total_spend(
        warehouse, [*non_category_columns, *CATEGORY.attributes], slicers
    )
    if non_category_columns:
        # After aggregation each window partition has one row per category, so skew is not an issue.
        all_categories_total = F.sum("total_gasto").over(
            Window.partitionBy(*non_category_columns)
        )
    else:
        all_categories_total = category_spend_df.select(F.sum("total_gasto")).scalar()
    selected_df = category_spend_df.withColumn(
        "_all_categories", all_categories_total
    ).filter(build_slicer_predicate(category_slicers))

    include_subtotals = subtotals and len(non_category_columns) < len(group_by)
    grouped = (
        selected_df.groupingSets([group_by, non_category_columns], *group_by)
        if include_subtotals
        else selected_df.groupBy(*group_by)
    )
    return grouped.agg(
        money_sum("total_gasto").alias("total_gasto"),
        safe_divide("sum(total_gasto)", "max(_all_categories)").alias("pct_categoria"),
    )


def calendar_drilldown(warehouse: Warehouse) -> DataFrame:
    """Roll up the measures and the exact distinct count of purchasing cards from day to all time.

    ``nivel`` is the number of date hierarchy attributes a row is grouped by. Cards are tracked as
    bitmasks over blocks of 64 ids, which can be merged up the hierarchy just like the sums.
    """
    fact_df = warehouse.fact.filter("valor_brl != 0")
    daily_df = (
        join_dimension_attributes(warehouse, fact_df, DATE_HIERARCHY, keep_orphans=True)
        .groupBy(*DATE_HIERARCHY, block_of("id_titular").alias("_block"))
        .agg(
            expr("sum(if(valor_brl > 0, 1L, NULL)) AS qtd_compras"),
            money_sum("if(valor_brl > 0, valor_brl, NULL)").alias("total_gasto"),
            money_sum("if(valor_brl < 0, valor_brl, NULL)").alias("total_estornos"),
            mask_of("if(valor_brl > 0, id_titular, NULL)").alias("_cards"),
        )
    )
    count_agg = F.sum("qtd_compras").alias("qtd_compras")
    spend_agg = money_sum("total_gasto").alias("total_gasto")
    credits_agg = money_sum("total_estornos").alias("total_estornos")
    depths = range(len(DATE_HIERARCHY) + 1)
    rollup = daily_df.groupingSets(
        [["_block", *DATE_HIERARCHY[:depth]] for depth in depths],
        "_block",
        *DATE_HIERARCHY,
    )
    level = expr(f"{len(DATE_HIERARCHY)} - bit_count(grouping_id()) AS nivel")
    return (
        rollup.agg(
            level, count_agg, spend_agg, credits_agg, bit_or("_cards").alias("_cards")
        )
        .groupBy("nivel", *DATE_HIERARCHY)
        .agg(
            count_agg,
            spend_agg,
            F.sum(bit_count("_cards")).alias("qtd_cartoes"),
            credits_agg,
        )
    )
