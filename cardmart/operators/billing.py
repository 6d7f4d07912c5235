"""Billing analysis: statement balances, payment coverage, billing lag and installments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, expr

from cardmart.functions.dates import month_index, month_start
from cardmart.functions.money import money_sum, safe_divide
from cardmart.functions.paths import extract_account, extract_due_date
from cardmart.operators.ordering import with_running_totals
from cardmart.operators.star import join_purchase_date, filter_purchases
from cardmart.schema import MONEY_TOTAL
from cardmart.warehouse import Warehouse

# Matches the descriptors of credits that are bill payments rather than refunds.
BILL_PAYMENT_PATTERN = "(?iu)quita[cç][aã]o|pagamento"


def statement_balances(clean_df: DataFrame) -> DataFrame:
    """Return each statement's totals, running account balance and months since the previous one.

    A gap of more than one month indicates a missing statement.
    """
    statements = (
        clean_df.groupBy("arquivo_origem")
        .agg(
            count("*").alias("qtd_linhas"),
            money_sum("greatest(valor_brl, 0)").alias("total_compras"),
            money_sum("least(valor_brl, 0)").alias("total_creditos"),
        )
        .withColumns({"conta": extract_account(), "vencimento": extract_due_date()})
    )
    balances = with_running_totals(
        statements,
        ["conta"],
        ["arquivo_origem"],
        totals={"saldo": "total_compras + total_creditos"},
        previous={"_previous_due": "vencimento"},
    )
    return balances.select(
        "arquivo_origem",
        "conta",
        "vencimento",
        "qtd_linhas",
        "total_compras",
        "total_creditos",
        col("saldo").cast(MONEY_TOTAL),
        (month_index("vencimento") - month_index("_previous_due")).alias(
            "meses_desde_anterior"
        ),
    )


def payment_coverage(
    clean_df: DataFrame, payment_pattern: str = BILL_PAYMENT_PATTERN
) -> DataFrame:
    """Return how much of each monthly bill an account paid, based on the next month's statement.

    The bill is that month's purchases net of refunds. Payments are the credits whose descriptor
    matches ``payment_pattern``. Files without a due date are excluded.
    """
    is_payment = (col("valor_brl") < 0) & col("nome_estabelecimento").rlike(
        payment_pattern
    )
    statements = (
        clean_df.withColumn("_payment", is_payment)
        .groupBy("arquivo_origem")
        .agg(
            expr("sum(if(_payment, 0, valor_brl)) AS _billed"),
            expr("sum(if(_payment, -valor_brl, 0)) AS _paid"),
        )
        .withColumns(
            {"conta": extract_account(), "_month": month_start(extract_due_date())}
        )
    )
    # Unpivot each statement into its own month's bill and the previous month's payment.
    entries = statements.selectExpr(
        "conta",
        """stack(2, _month, _billed, NULL, add_months(_month, -1), NULL, _paid)
           AS (mes_fatura, _bill, _payment)""",
    )
    status_expr = """CASE WHEN total_pago IS NULL THEN 'sem_fatura_seguinte'
                      WHEN total_faturado <= 0 THEN 'nada_devido'
                      WHEN total_pago >= total_faturado THEN 'integral'
                      WHEN total_pago > 0 THEN 'parcial'
                      ELSE 'sem_pagamento' END"""
    return (
        entries.groupBy("conta", "mes_fatura")
        .agg(
            money_sum("_bill").alias("total_faturado"),
            money_sum("_payment").alias("total_pago"),
        )
        .filter("mes_fatura IS NOT NULL AND total_faturado IS NOT NULL")
        .withColumn(
            "fracao_paga", safe_divide("total_pago", "greatest(total_faturado, 0)")
        )
        .withColumn("situacao", expr(status_expr))
    )


def billing_lag(clean_df: DataFrame) -> DataFrame:
    """Return the distribution of each purchase month's spend across billing months."""
    monthly_totals = (
        clean_df.groupBy(
            month_start("data_completa").alias("mes_compra"),
            month_start(extract_due_date()).alias("mes_fatura"),
        )
        .agg(
            expr("count_if(valor_brl > 0)").alias("qtd_compras"),
            money_sum("greatest(valor_brl, 0)").alias("total_gasto"),
        )
        .filter("qtd_compras > 0")
        .withColumn(
            "_month_total", F.sum("total_gasto").over(Window.partitionBy("mes_compra"))
        )
    )
    return monthly_totals.select(
        "mes_compra",
        "mes_fatura",
        (month_index("mes_fatura") - month_index("mes_compra")).alias("meses_depois"),
        "qtd_compras",
        "total_gasto",
        safe_divide("total_gasto", "_month_total").alias("fracao"),
    )


def installment_plans(warehouse: Warehouse) -> DataFrame:
    """Group installment lines into plans, counting missing and duplicate installments.

    A plan is keyed by card, merchant, purchase date and number of installments.
    """
    plan_key = ("id_titular", "id_estabelecimento", "data_completa", "total_parcelas")
    lines = filter_purchases(warehouse.fact).filter(
        "total_parcelas >= 2 AND num_parcela BETWEEN 1 AND total_parcelas"
    )
    installments = (
        join_purchase_date(warehouse, lines)
        .groupBy(*plan_key, "num_parcela")
        .agg(
            count("*").alias("_lines"),
            F.sum("valor_brl").alias("_billed"),
            F.min("valor_brl").alias("_amount"),
        )
    )
    return installments.groupBy(*plan_key).agg(
        expr("min(num_parcela) AS primeira_parcela"),
        expr("max(num_parcela) AS ultima_parcela"),
        expr("max(num_parcela) - min(num_parcela) + 1 - count(*) AS qtd_faltantes"),
        expr("sum(_lines) - count(*) AS qtd_repetidas"),
        money_sum("_billed").alias("total_cobrado"),
        expr("max_by(_amount, num_parcela) AS valor_parcela"),
        expr("max(num_parcela) = total_parcelas AS concluida"),
    )


def future_installments(clean_df: DataFrame, horizon_months: int = 24) -> DataFrame:
    """Project each account's monthly charges for the open plans on its latest statement."""
    files = clean_df.select("arquivo_origem").distinct()
    latest_due_dates = files.groupBy(extract_account().alias("conta")).agg(
        F.max(extract_due_date()).alias("vencimento")
    )
    is_open = "valor_brl > 0 AND num_parcela >= 1 AND num_parcela < total_parcelas"
    months_left = (
        f"if({is_open}, least(total_parcelas - num_parcela, {horizon_months}), NULL)"
    )
    outstanding_df = (
        # Filter on the raw text: filtering on is_open would reparse every line once per comparison.
        clean_df.filter("contains(parcela_texto, '/')")
        .groupBy("arquivo_origem", expr(months_left).alias("_left"))
        .agg(count("*").alias("_lines"), F.sum("valor_brl").alias("_amount"))
        .withColumns({"conta": extract_account(), "vencimento": extract_due_date()})
    )
    return (
        outstanding_df.join(latest_due_dates, ["conta", "vencimento"])
        .withColumn("_ahead", expr("explode(sequence(1, _left))"))
        .groupBy(
            "conta", add_months(month_start("vencimento"), "_ahead").alias("mes_fatura")
        )
        .agg(
            F.sum("_lines").alias("qtd_parcelas"),
            money_sum("_amount").alias("total_previsto"),
        )
    )
