"""Spend over time. Rows are pre-aggregated by month or day, which bounds window partition sizes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, unix_date, year

from cardmart.functions.dates import month_index, month_start
from cardmart.functions.money import money_sum, safe_divide
from cardmart.operators.cleaning import with_pushdown_barrier
from cardmart.operators.star import (
    join_purchase_date,
    filter_purchases,
    aggregate_totals,
)
from cardmart.schema import MONEY_TOTAL
from cardmart.session import materialize
from cardmart.warehouse import Warehouse

SUMMARY_KEY = ("ano", "mes", "nome_categoria")


def category_trends(warehouse: Warehouse) -> DataFrame:
    """Compute zero-filled monthly spend per category, with MoM and YoY change and the YTD total."""
    daily_df = aggregate_totals(
        warehouse, filter_purchases(warehouse.fact), ["nome_categoria", "data_completa"]
    )
    with_month_df = daily_df.filter("data_completa IS NOT NULL").select(
        "nome_categoria",
        month_start("data_completa").alias("inicio_mes"),
        "total_gasto",
    )
    spend_df = materialize(with_month_df, "category-days")
    calendar_df = spend_df.selectExpr(
        "sequence(min(inicio_mes), max(inicio_mes), INTERVAL 1 MONTH)"
    )
    monthly_df = (
        spend_df.select("nome_categoria")
        .distinct()
        .withColumn("_calendar", calendar_df.scalar())
        .selectExpr(
            "nome_categoria", "explode(_calendar) AS inicio_mes", "0 AS total_gasto"
        )
        .unionByName(spend_df)
        .groupBy("nome_categoria", "inicio_mes")
        .agg(money_sum("total_gasto").alias("total_gasto"))
    )

    category_window = Window.partitionBy("nome_categoria").orderBy("inicio_mes")
    ytd_window = Window.partitionBy("nome_categoria", year("inicio_mes")).orderBy(
        "inicio_mes"
    )
    lagged_df = monthly_df.withColumns(
        {
            "_last_month": lag("total_gasto").over(category_window),
            "_last_year": lag("total_gasto", 12).over(category_window),
        }
    )
    return lagged_df.select(
        *monthly_df.columns,
        safe_divide("total_gasto - _last_month", "_last_month").alias(
            "variacao_mensal"
        ),
        safe_divide("total_gasto - _last_year", "_last_year").alias("variacao_anual"),
        F.sum("total_gasto").over(ytd_window).cast(MONEY_TOTAL).alias("acumulado_ano"),
    )


def rolling_card_spend(warehouse: Warehouse, days: int = 30) -> DataFrame:
    """Compute each card's daily spend, rolling ``days`` totals and days since its last purchase."""
    daily_df = (
        join_purchase_date(warehouse, filter_purchases(warehouse.fact))
        .groupBy("id_titular", "data_completa")
        .agg(money_sum("valor_brl").alias("total_dia"), count("*").alias("_lines"))
        .withColumn("_day", unix_date("data_completa"))
    )
    card_window = Window.partitionBy("id_titular").orderBy("_day")
    rolling_window = card_window.rangeBetween(1 - days, Window.currentRow)
    return daily_df.select(
        "id_titular",
        "data_completa",
        "total_dia",
        F.sum("_lines").over(rolling_window).alias(f"qtd_{days}_dias"),
        F.sum("total_dia")
        .over(rolling_window)
        .cast(MONEY_TOTAL)
        .alias(f"total_{days}_dias"),
        (col("_day") - lag("_day").over(card_window)).alias("dias_desde_anterior"),
    )


def card_cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute monthly retention for cohorts of cards, grouped by month of first purchase.

    Only single payments and first installments count, because later or unparseable installments may
    carry a purchase date from before the first stored statement. ``ja_existiam`` flags the earliest
    cohort, whose cards were first observed in that month rather than new.
    """
    card_months_df = (
        join_purchase_date(
            warehouse, filter_purchases(warehouse.fact).filter("num_parcela = 1")
        )
        .groupBy("id_titular", month_start("data_completa").alias("_month"))
        .agg(F.sum("valor_brl").alias("_amount"))
        .withColumn("coorte", F.min("_month").over(Window.partitionBy("id_titular")))
    )
    cohort_age = (month_index("_month") - month_index("coorte")).alias("meses_depois")
    cohort_size = F.max("qtd_cartoes").over(Window.partitionBy("coorte"))
    agg_exprs = (
        count("*").alias("qtd_cartoes"),
        money_sum("_amount").alias("total_gasto"),
    )
    cohorts_df = materialize(
        card_months_df.groupBy("coorte", cohort_age).agg(*agg_exprs), "cohorts"
    )
    return cohorts_df.withColumns(
        {
            "retencao": col("qtd_cartoes") / cohort_size,
            "ja_existiam": col("coorte") == cohorts_df.select(F.min("coorte")).scalar(),
        }
    )


def category_month_summary(warehouse: Warehouse) -> DataFrame:
    """Compute additive purchase count and spend per month and category for incremental updates."""
    totals_df = aggregate_totals(
        warehouse, filter_purchases(warehouse.fact), SUMMARY_KEY
    )
    return totals_df.select(*SUMMARY_KEY, "qtd_compras", "total_gasto")


def merge_into_summary(summary_df: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Upsert cleaned lines into the month/category summary, recording each row's merge action."""
    existing_df = summary_df.selectExpr(
        *SUMMARY_KEY, "qtd_compras", "total_gasto", "true AS _stored"
    )
    incoming_df = filter_purchases(
        with_pushdown_barrier(clean_df, "valor_brl")
    ).selectExpr(
        *SUMMARY_KEY,
        "1L AS qtd_compras",
        "valor_brl AS total_gasto",
        "false AS _stored",
    )
    action_sql = (
        "if(every(_stored), 'mantida', if(some(_stored), 'atualizada', 'inserida'))"
    )
    return (
        existing_df.unionByName(incoming_df)
        .groupBy(*SUMMARY_KEY)
        .agg(
            F.sum("qtd_compras").alias("qtd_compras"),
            money_sum("total_gasto").alias("total_gasto"),
            money_sum("if(_stored, total_gasto, NULL)").alias("total_anterior"),
            expr(action_sql).alias("acao"),
        )
    )
