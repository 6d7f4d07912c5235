"""Jobs that build the thirteen standard reports individually or publish them together."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from cardmart.functions.money import money_sum
from cardmart.operators import reports
from cardmart.sources.publishing import publish
from cardmart.sources.tables import read_warehouse, register_views

# Maps each report to the column summed as a control total to reconcile its published copy.
_CONTROL_COLUMNS = {
    "overall_kpis": "gasto_total_brl",
    "spend_by_card": "total_gasto",
    "spend_by_holder_month": "total_mes",
    "top_categories": "total_gasto",
    "monthly_spend": "total_mes",
    "compare_holders": "total_gasto",
    "top_merchants": "total_gasto",
    "installment_mix": "total_gasto",
    "spend_by_weekday": "total_gasto",
    "credits_by_holder_category": "total_estornado",
    "foreign_transactions": "valor_brl",
    "quarterly_spend": "total_trimestre",
    "category_month_spend": "total_gasto",
}


def publish_reports(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Atomically replace all reports in the target and return their row counts and control totals.

    The five warehouse tables stay registered as views for ad hoc SQL queries.
    """
    warehouse = read_warehouse(spark, folder, verify=True)
    register_views(warehouse)
    store = publish(spark, reports.build_all_reports(warehouse), target)
    control_total_dfs = (
        store.read(report).select(
            lit(report).alias("relatorio"),
            count("*").alias("qtd_linhas"),
            money_sum(column).alias("total_controle"),
        )
        for report, column in _CONTROL_COLUMNS.items()
    )
    return reduce(DataFrame.unionByName, control_total_dfs)


def overall_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Report the overall KPIs for the whole period."""
    return reports.overall_kpis(read_warehouse(spark, folder))


def spend_by_card(spark: SparkSession, folder: str) -> DataFrame:
    """Report spend by card."""
    return reports.spend_by_card(read_warehouse(spark, folder))


def spend_by_holder_month(spark: SparkSession, folder: str) -> DataFrame:
    """Report spend by holder and month."""
    return reports.spend_by_holder_month(read_warehouse(spark, folder))


def top_categories(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Report the top ``n`` categories by spend and their share of the total."""
    return reports.top_categories(read_warehouse(spark, folder), n)


def monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Report total spend by month."""
    return reports.monthly_spend(read_warehouse(spark, folder))


def compare_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Compare holders by the count, total, mean, minimum and maximum of their purchases."""
    return reports.compare_holders(read_warehouse(spark, folder))


def top_merchants(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Report the top ``n`` merchants by spend."""
    return reports.top_merchants(read_warehouse(spark, folder), n)


def installment_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report spend by payment type: upfront, short installment plan or long installment plan."""
    return reports.installment_mix(read_warehouse(spark, folder))


def spend_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Report purchases by day of the week."""
    return reports.spend_by_weekday(read_warehouse(spark, folder))


def credits_by_holder_category(spark: SparkSession, folder: str) -> DataFrame:
    """Report refunds and other credits by holder and category."""
    return reports.credits_by_holder_category(read_warehouse(spark, folder))


def foreign_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """List every transaction charged in US dollars."""
    return reports.foreign_transactions(read_warehouse(spark, folder))


def quarterly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Report total spend by quarter."""
    return reports.quarterly_spend(read_warehouse(spark, folder))


def category_month_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Report spend by month and category."""
    return reports.category_month_spend(read_warehouse(spark, folder))
