"""The thirteen standard reports. Each takes a full or sliced warehouse and is fully ordered.

Spend includes purchases only, and periods are based on the purchase date rather than the statement.
Fact rows with no match in a dimension that a report displays are excluded from that report.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cardmart.functions.money import money_sum, rounded_ratio
from cardmart.operators.ordering import with_running_totals, to_sort_columns
from cardmart.operators.star import (
    add_payment_type,
    filter_credits,
    filter_foreign_lines,
    filter_purchases,
    summarize_purchases,
    aggregate_totals,
    join_dimension_attributes,
)
from cardmart.schema import MONEY_TOTAL
from cardmart.session import run_concurrently
from cardmart.warehouse import Warehouse


def _aggregate_spend(warehouse: Warehouse, group_by: Sequence[str]) -> DataFrame:
    totals_df = aggregate_totals(warehouse, filter_purchases(warehouse.fact), group_by)
    return totals_df.withColumn(
        "ticket_medio", rounded_ratio("total_gasto", "qtd_compras")
    )


def _spend_sorted_by_total(warehouse: Warehouse, *group_by: str) -> DataFrame:
    return _aggregate_spend(warehouse, group_by).orderBy(
        desc("total_gasto"), *to_sort_columns(group_by)
    )


def _spend_sorted_by_key(warehouse: Warehouse, *group_by: str) -> DataFrame:
    return _aggregate_spend(warehouse, group_by).orderBy(*to_sort_columns(group_by))


def overall_kpis(warehouse: Warehouse) -> DataFrame:
    """Return summary KPIs over all lines. Credits are included, so the total is a net amount."""
    # Aggregate the fact table by card and by category in one pass. Only category rows have amounts.
    stacked_df = warehouse.fact.selectExpr(
        "stack(2, true, id_titular, NULL, false, id_categoria, valor_brl) AS (is_card, id, amount)"
    )
    totals_df = stacked_df.groupBy("is_card", "id").agg(
        expr("count(amount) AS lines"),
        expr("sum(amount) AS total"),
        expr("max(amount) AS largest"),
        expr("min(amount) AS smallest"),
        expr("count_if(amount < 0) AS credits"),
        expr("sum(if(amount < 0, amount, NULL)) AS credited"),
    )
    return totals_df.select(
        expr("coalesce(sum(lines), 0) AS total_transacoes"),
        money_sum("total").alias("gasto_total_brl"),
        rounded_ratio(f"CAST(sum(total) AS {MONEY_TOTAL})", "sum(lines)").alias(
            "ticket_medio"
        ),
        expr("max(largest) AS maior_compra"),
        expr("min(smallest) AS menor_compra"),
        expr("count_if(is_card) AS qtd_titulares"),
        expr("count_if(NOT is_card) AS qtd_categorias"),
        expr("coalesce(sum(credits), 0) AS qtd_estornos"),
        money_sum("credited").alias("total_estornado"),
    )


def spend_by_card(warehouse: Warehouse) -> DataFrame:
    """Return spend per card, largest first."""
    card_key = ("nome_titular", "final_cartao")
    return _spend_sorted_by_total(warehouse, *card_key).select(
        *card_key, "qtd_compras", "total_gasto", "ticket_medio"
    )


def spend_by_holder_month(warehouse: Warehouse) -> DataFrame:
    """Return monthly spend per holder across all of their cards."""
    group_by = ("nome_titular", "ano", "mes")
    return _spend_sorted_by_key(warehouse, *group_by).selectExpr(
        *group_by, "qtd_compras", "total_gasto AS total_mes"
    )


def top_categories(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return the top ``n`` categories by spend, with their percentage of total fact table spend."""
    totals_df = aggregate_totals(
        warehouse,
        filter_purchases(warehouse.fact),
        ["nome_categoria"],
        keep_orphans=True,
    )
    # There are few categories, so collect their totals into one row to scan the fact table once.
    with_grand_total_df = totals_df.selectExpr(
        "inline(collect_list(struct(nome_categoria, qtd_compras, total_gasto)))",
        f"CAST(sum(total_gasto) AS {MONEY_TOTAL}) AS _all_spend",
    )
    percentage = rounded_ratio("100 * total_gasto", "_all_spend", "decimal(5,2)")
    return (
        with_grand_total_df.filter("nome_categoria IS NOT NULL")
        .orderBy(desc("total_gasto"), "nome_categoria")
        .limit(n)
        .select(
            "nome_categoria",
            "qtd_compras",
            "total_gasto",
            rounded_ratio("total_gasto", "qtd_compras").alias("ticket_medio"),
            percentage.alias("pct_total"),
        )
    )


def monthly_spend(warehouse: Warehouse) -> DataFrame:
    """Return spend per month, with undated purchases last."""
    return _spend_sorted_by_key(warehouse, "ano", "mes").selectExpr(
        "ano",
        "mes",
        "qtd_compras",
        "total_gasto AS total_mes",
        "ticket_medio AS ticket_medio_mes",
    )


def compare_holders(warehouse: Warehouse) -> DataFrame:
    """Return the count, total, mean, max and min of purchases per holder, largest total first."""
    return _spend_sorted_by_total(warehouse, "nome_titular").selectExpr(
        "nome_titular",
        "qtd_compras AS qtd_transacoes",
        "total_gasto",
        "ticket_medio AS valor_medio_transacao",
        "maior_compra",
        "menor_compra",
    )


def top_merchants(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return the top ``n`` merchant descriptors by spend."""
    top_df = _spend_sorted_by_total(warehouse, "nome_estabelecimento").limit(n)
    return top_df.selectExpr(
        "nome_estabelecimento",
        "qtd_compras AS qtd_visitas",
        "total_gasto",
        "ticket_medio",
    )


def installment_mix(warehouse: Warehouse) -> DataFrame:
    """Return spend by payment type (single payment, short plan or long plan), largest first."""
    labelled_warehouse = warehouse.with_fact(add_payment_type(warehouse.fact))
    return _spend_sorted_by_total(labelled_warehouse, "tipo_pagamento").selectExpr(
        "tipo_pagamento", "qtd_compras", "total_gasto", "ticket_medio AS valor_medio"
    )


def spend_by_weekday(warehouse: Warehouse) -> DataFrame:
    """Return purchase count and spend per day of the week, largest spend first."""
    return _spend_sorted_by_total(warehouse, "dia_semana").selectExpr(
        "dia_semana", "qtd_compras AS qtd_transacoes", "total_gasto", "ticket_medio"
    )


def credits_by_holder_category(warehouse: Warehouse) -> DataFrame:
    """Return refunds and other credits per holder and category, most negative first."""
    group_by = ("nome_titular", "nome_categoria")
    return (
        aggregate_totals(warehouse, filter_credits(warehouse.fact), group_by)
        .selectExpr(*group_by, "qtd_estornos", "total_estornos AS total_estornado")
        .orderBy("total_estornado", *group_by)
    )


def foreign_transactions(warehouse: Warehouse) -> DataFrame:
    """Return every line charged in USD with its stated amounts, largest BRL amount first."""
    attributes = ("nome_titular", "nome_estabelecimento", "data_completa")
    return (
        join_dimension_attributes(
            warehouse, filter_foreign_lines(warehouse.fact), attributes
        )
        .orderBy(desc("valor_brl"), "id_transacao")
        .select(*attributes, "valor_usd", "cotacao", "valor_brl")
    )


def quarterly_spend(warehouse: Warehouse) -> DataFrame:
    """Return spend per calendar quarter, with undated purchases last."""
    group_by = ("ano", "trimestre")
    return _spend_sorted_by_key(warehouse, *group_by).selectExpr(
        *group_by, "qtd_compras", "total_gasto AS total_trimestre"
    )


def category_month_spend(warehouse: Warehouse) -> DataFrame:
    """Return spend per month and category, with each month's largest category first."""
    return (
        _aggregate_spend(warehouse, ("ano", "mes", "nome_categoria"))
        .select("ano", "mes", "nome_categoria", "total_gasto")
        .orderBy(
            *to_sort_columns(["ano", "mes", desc("total_gasto"), "nome_categoria"])
        )
    )


def build_all_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Build all reports, keyed by name. Seven read from two small aggregates of the fact table."""
    by_card, by_day_and_category = run_concurrently(
        warehouse.fact.sparkSession,
        lambda id_columns: summarize_purchases(warehouse, id_columns),
        [["id_titular"], ["id_data", "id_categoria"]],
    )
    report_sources = {
        overall_kpis: warehouse,
        spend_by_card: by_card,
        spend_by_holder_month: warehouse,
        top_categories: by_day_and_category,
        monthly_spend: by_day_and_category,
        compare_holders: by_card,
        top_merchants: warehouse,
        installment_mix: warehouse,
        spend_by_weekday: by_day_and_category,
        credits_by_holder_category: warehouse,
        foreign_transactions: warehouse,
        quarterly_spend: by_day_and_category,
        category_month_spend: by_day_and_category,
    }
    return {
        report.__name__: report(source) for report, source in report_sources.items()
    }


def format_report_lines(stored_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Format the rows of reports read from their Parquet files as numbered lines of text.

    Values are semicolon-delimited and unquoted, and nulls are written as NULL.
    """

    def format_report(name: str) -> DataFrame:
        value_exprs = (
            f"coalesce(string({column}), 'NULL')"
            for column in stored_reports[name].columns
        )
        return stored_reports[name].selectExpr(
            f"'{name}' AS relatorio",
            f"concat_ws(';', {', '.join(value_exprs)}) AS linha",
            "int(split(_metadata.file_name, '-')[1]) AS _part",
            "_metadata.file_name AS _file",
            "_metadata.row_index AS _row",
        )

    lines_df = reduce(DataFrame.union, map(format_report, stored_reports))
    numbered_df = with_running_totals(
        lines_df, ["relatorio"], ["_part", "_file", "_row"], {"posicao": "1"}
    )
    return numbered_df.select("relatorio", "posicao", "linha")
