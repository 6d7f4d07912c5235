"""Dashboard datasets. They follow the same semantics as the measures unless noted."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, when

from cardmart.functions.money import money_sum, safe_divide
from cardmart.operators.joins import lookup
from cardmart.operators.measures import SPEND_MEASURES, spend_measures, total_spend
from cardmart.operators.ordering import top_n_per_group
from cardmart.operators.star import (
    Slicers,
    filter_purchases,
    slice_warehouse,
    aggregate_totals,
    join_dimension_attributes,
)
from cardmart.schema import (
    CATEGORY,
    DATE,
    PAID_IN_INSTALLMENTS,
    MERCHANT,
    PAID_UPFRONT,
    Dimension,
)
from cardmart.session import materialize
from cardmart.warehouse import Warehouse

_ADDITIVE_MEASURES = ("total_gasto", "qtd_compras")


def _reaggregate(totals: DataFrame, *group_by: Column | str) -> DataFrame:
    return totals.groupBy(*group_by).agg(
        money_sum("total_gasto").alias("total_gasto"),
        F.sum("qtd_compras").alias("qtd_compras"),
    )


def _with_average_ticket(totals: DataFrame) -> DataFrame:
    return totals.withColumn("ticket_medio", safe_divide("total_gasto", "qtd_compras"))


def _with_spend_share(totals: DataFrame, output_column: str) -> DataFrame:
    with_grand_total = totals.withColumn(
        "_whole", totals.select(F.sum("total_gasto")).scalar()
    )
    return with_grand_total.withColumn(
        output_column, safe_divide("total_gasto", "_whole")
    ).drop("_whole")


def _with_payment_type(warehouse: Warehouse) -> Warehouse:
    payment_type = when(col("total_parcelas") == 1, PAID_UPFRONT).otherwise(
        PAID_IN_INSTALLMENTS
    )
    return warehouse.with_fact(warehouse.fact.withColumn("pagamento", payment_type))


def _expand_slicer_options(totals: DataFrame, slicer: str, attribute: str) -> DataFrame:
    """Emit each row with ``slicer`` null (unfiltered), and again set to ``attribute`` if not null."""
    return totals.withColumn(
        slicer, expr(f"explode(array_distinct(array(NULL, {attribute})))")
    )


def _aggregate_at_two_grains(
    warehouse: Warehouse,
    shared_columns: list[str],
    detail_columns: list[str],
    dimension: Dimension,
) -> tuple[DataFrame, DataFrame]:
    """Aggregate spend over two grouping sets in a single scan.

    Both group by ``shared_columns``; the first adds ``detail_columns`` and the second ``dimension``.
    """
    date_attributes = [
        name for name in (*shared_columns, *detail_columns) if name in DATE.attributes
    ]
    purchases = join_dimension_attributes(
        warehouse, filter_purchases(warehouse.fact), date_attributes, keep_orphans=True
    )
    is_detail = col("_detailed")
    masked_columns = {name: when(is_detail, col(name)) for name in detail_columns}
    masked_columns[dimension.id] = when(~is_detail, col(dimension.id))
    expanded_df = purchases.withColumn(
        "_detailed", expr("explode(array(true, false))")
    ).withColumns(masked_columns)

    group_by = ["_detailed", *shared_columns, *detail_columns, *dimension.key]
    totals = aggregate_totals(
        warehouse, expanded_df, group_by, keep_orphans=True
    ).select(*group_by, *_ADDITIVE_MEASURES)
    materialized_df = materialize(totals, "cells")
    return materialized_df.filter(is_detail), materialized_df.filter(~is_detail)


def kpi_cards(warehouse: Warehouse, slicers: Slicers | None = None) -> DataFrame:
    """Return a single row with total spend, purchase count and average ticket."""
    return spend_measures(warehouse, (), slicers, SPEND_MEASURES)


def holder_summary(warehouse: Warehouse, slicers: Slicers | None = None) -> DataFrame:
    """Return purchase count, spend and average ticket per holder."""
    measures = ["qtd_compras", "total_gasto", "ticket_medio"]
    return spend_measures(warehouse, ["nome_titular"], slicers, measures)


def holder_share(warehouse: Warehouse, slicers: Slicers | None = None) -> DataFrame:
    """Return each holder's spend and share of total spend after applying the slicers."""
    return _with_spend_share(
        total_spend(warehouse, ["nome_titular"], slicers), "pct_titular"
    )


def upfront_vs_installment(
    warehouse: Warehouse, slicers: Slicers | None = None
) -> DataFrame:
    """Return count, spend and share of spend for upfront purchases versus all others."""
    measures = ["qtd_compras", "total_gasto"]
    totals = spend_measures(
        _with_payment_type(warehouse), ["pagamento"], slicers, measures
    )
    return _with_spend_share(totals, "fracao")


def overview_visuals(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Precompute KPI cards, category spend and monthly spend for every holder and year selection.

    ``filtro_titular`` and ``filtro_ano`` hold the selection; null means the slicer is not applied.
    """

    def aggregate_per_selection(totals: DataFrame, *axis_columns: str) -> DataFrame:
        expanded_df = _expand_slicer_options(totals, "filtro_ano", "ano")
        known_holders = expanded_df.filter("nome_titular IS NOT NULL")
        per_holder = _reaggregate(
            known_holders,
            col("nome_titular").alias("filtro_titular"),
            "filtro_ano",
            *axis_columns,
        )
        all_holders = _reaggregate(expanded_df, "filtro_ano", *axis_columns)
        return _with_average_ticket(
            per_holder.unionByName(all_holders, allowMissingColumns=True)
        )

    monthly_totals, category_totals = _aggregate_at_two_grains(
        warehouse, ["nome_titular", "ano"], ["mes"], CATEGORY
    )
    return {
        "kpi": aggregate_per_selection(monthly_totals),
        "categoria": aggregate_per_selection(category_totals, "nome_categoria"),
        "mes": aggregate_per_selection(monthly_totals, "ano", "mes"),
    }


def holder_visuals(
    warehouse: Warehouse, slicers: Slicers | None = None
) -> dict[str, DataFrame]:
    """Return monthly totals per holder, and a per-holder summary with share of total spend."""
    monthly_totals = spend_measures(
        warehouse, ["nome_titular", "ano", "mes"], slicers, _ADDITIVE_MEASURES
    )
    monthly_totals = materialize(monthly_totals, "holder-months")
    summary = _with_spend_share(
        _reaggregate(monthly_totals, "nome_titular"), "pct_titular"
    )
    return {
        "mensal": _with_average_ticket(monthly_totals),
        "resumo": _with_average_ticket(summary),
    }


def behavior_visuals(warehouse: Warehouse, top_n: int = 10) -> dict[str, DataFrame]:
    """Return spend by payment type, weekday and the ``top_n`` merchants, overall and per year.

    ``filtro_ano`` is the year, or null for all purchases; ``fracao`` is the share of that
    selection's spend.
    """

    def aggregate_per_year(totals: DataFrame, *label_columns: str) -> DataFrame:
        expanded_df = _expand_slicer_options(totals, "filtro_ano", "ano")
        return _reaggregate(
            expanded_df,
            "filtro_ano",
            *(col(name).alias("rotulo") for name in label_columns),
        )

    behavior_totals, merchant_totals = _aggregate_at_two_grains(
        _with_payment_type(warehouse), ["ano"], ["pagamento", "dia_semana"], MERCHANT
    )
    yearly_totals = aggregate_per_year(behavior_totals).selectExpr(
        "filtro_ano", "total_gasto AS _whole"
    )
    merchants_by_year = aggregate_per_year(merchant_totals, "nome_estabelecimento")
    top_merchants = top_n_per_group(
        merchants_by_year, ["filtro_ano"], [desc("total_gasto"), "rotulo"], top_n
    )
    year_spend = F.sum("total_gasto").over(Window.partitionBy("filtro_ano"))
    visuals = {
        "pagamento": aggregate_per_year(behavior_totals, "pagamento").withColumn(
            "_whole", year_spend
        ),
        "dia_semana": aggregate_per_year(behavior_totals, "dia_semana").withColumn(
            "_whole", year_spend
        ),
        "estabelecimento": lookup(
            top_merchants,
            yearly_totals,
            ["filtro_ano"],
            null_safe=True,
            probe=yearly_totals,
        ),
    }
    share = safe_divide("total_gasto", "_whole").alias("fracao")
    return {
        visual: df.select("filtro_ano", "rotulo", "qtd_compras", "total_gasto", share)
        for visual, df in visuals.items()
    }


def category_month_matrix(
    warehouse: Warehouse, slicers: Slicers | None = None
) -> DataFrame:
    """Pivot spend into a heat map with one row per category and year and one column per month.

    Months without purchases are null. As in the corresponding report, rows with an unknown date or
    category id are excluded.
    """
    row_key = ["nome_categoria", "ano"]
    months = list(range(1, 13))
    return (
        aggregate_totals(
            warehouse,
            filter_purchases(slice_warehouse(warehouse, slicers).fact),
            [*row_key, "mes"],
        )
        .filter("ano IS NOT NULL AND mes BETWEEN 1 AND 12")
        .groupBy(*row_key)
        .pivot("mes", months)
        .agg(money_sum("total_gasto"))
        .toDF(*row_key, *(f"mes_{month:02d}" for month in months))
    )
