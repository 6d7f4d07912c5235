"""Jobs that evaluate measures and publish dashboard datasets."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cardmart.operators import dashboards, measures
from cardmart.operators.star import Slicers
from cardmart.sources.publishing import publish
from cardmart.sources.tables import read_warehouse

CALENDAR_SUMMARY = "resumo_calendario"

HOLDER_AND_CATEGORY = ("nome_titular", "nome_categoria")
SECOND_HALF_OF_2023 = {"ano": (2023,), "trimestre": (3, 4)}
DINING_AND_TRAVEL_IN_2023 = {
    "ano": (2023,),
    "nome_categoria": ("Refeições fora de casa", "Mobilidade urbana", "Hospedagem"),
}


def _publish_visuals(
    spark: SparkSession,
    dashboard: str,
    visuals: Mapping[str, DataFrame],
    target: str | None,
) -> DataFrame:
    """Publish one table per visual and return their union, tagged with a ``visual`` column."""
    table_names = {visual: f"{dashboard}_{visual}" for visual in visuals}
    store = publish(
        spark, {table_names[visual]: df for visual, df in visuals.items()}, target
    )
    published_dfs = (
        store.read(table_names[visual]).withColumn("visual", lit(visual))
        for visual in visuals
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        published_dfs,
    )


def dashboard_overview(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the KPI cards and the category and monthly charts for each holder and year filter."""
    visuals = dashboards.overview_visuals(read_warehouse(spark, folder))
    key_cols = (
        "filtro_titular",
        "filtro_ano",
        "visual",
        "nome_categoria",
        "ano",
        "mes",
    )
    published_df = _publish_visuals(spark, "visao_geral", visuals, target)
    return published_df.select(*key_cols, *measures.SPEND_MEASURES)


def dashboard_holders(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    slicers: Slicers | None = None,
) -> DataFrame:
    """Publish each holder's monthly totals and a summary row with their share of spend."""
    visuals = dashboards.holder_visuals(read_warehouse(spark, folder), slicers)
    key_cols = ("visual", "nome_titular", "ano", "mes")
    published_df = _publish_visuals(spark, "titulares", visuals, target)
    return published_df.select(
        *key_cols, "qtd_compras", "total_gasto", "ticket_medio", "pct_titular"
    )


def dashboard_behavior(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the payment type, weekday and top merchant breakdowns, overall and per year."""
    visuals = dashboards.behavior_visuals(read_warehouse(spark, folder))
    return _publish_visuals(spark, "comportamento", visuals, target).select(
        "filtro_ano", "visual", "rotulo", "qtd_compras", "total_gasto", "fracao"
    )


def calendar_drilldown(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Publish the measures at every level of the date hierarchy."""
    summary_df = measures.calendar_drilldown(read_warehouse(spark, folder))
    return publish(spark, {CALENDAR_SUMMARY: summary_df}, target).read(CALENDAR_SUMMARY)


def spend_measures(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = HOLDER_AND_CATEGORY,
    slicers: Slicers = SECOND_HALF_OF_2023,
) -> DataFrame:
    """Compute total spend, purchase count, average ticket and total credits per group."""
    return measures.spend_measures(read_warehouse(spark, folder), by, slicers)


def category_share(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = HOLDER_AND_CATEGORY,
    slicers: Slicers = DINING_AND_TRAVEL_IN_2023,
) -> DataFrame:
    """Compute each selected category's share of total spend, with subtotals for the selection."""
    return measures.category_share(
        read_warehouse(spark, folder), by, slicers, subtotals=True
    )


def total_spend(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("nome_categoria",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute total spend per group."""
    return measures.total_spend(read_warehouse(spark, folder), by, slicers)


def average_ticket(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("ano", "mes"),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute the average ticket per group."""
    return measures.average_ticket(read_warehouse(spark, folder), by, slicers)


def purchase_count(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("nome_estabelecimento",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Count purchases per group."""
    return measures.purchase_count(read_warehouse(spark, folder), by, slicers)


def total_credits(
    spark: SparkSession,
    folder: str,
    by: Sequence[str] = ("nome_titular",),
    slicers: Slicers | None = None,
) -> DataFrame:
    """Compute total credits per group."""
    return measures.total_credits(read_warehouse(spark, folder), by, slicers)


def kpi_cards(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Return the three KPIs in a single row."""
    return dashboards.kpi_cards(read_warehouse(spark, folder), slicers)


def holder_summary(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Compute each holder's purchase count, total spend and average ticket."""
    return dashboards.holder_summary(read_warehouse(spark, folder), slicers)


def holder_share(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Compute each holder's share of spend."""
    return dashboards.holder_share(read_warehouse(spark, folder), slicers)


def upfront_vs_installment(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Split spend into upfront and installment payments."""
    return dashboards.upfront_vs_installment(read_warehouse(spark, folder), slicers)


def category_month_matrix(
    spark: SparkSession, folder: str, slicers: Slicers | None = None
) -> DataFrame:
    """Build the category-by-month spend matrix for a heat map."""
    return dashboards.category_month_matrix(read_warehouse(spark, folder), slicers)
