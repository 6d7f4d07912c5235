"""Detect duplicate charges, refunds and subscriptions for each card and merchant."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    expr,
    lag,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from cardmart.functions.dates import month_index, month_start
from cardmart.functions.money import money_sum, safe_divide
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import with_running_totals
from cardmart.operators.star import (
    filter_credits,
    join_purchase_date,
    filter_purchases,
    aggregate_totals,
    join_dimension_attributes,
)
from cardmart.schema import MONEY_TOTAL
from cardmart.session import materialize_unless_small, estimate_partition_count
from cardmart.warehouse import Warehouse

_CARD_MERCHANT_KEY = ["id_titular", "id_estabelecimento"]


def duplicate_charges(warehouse: Warehouse) -> DataFrame:
    """Return each group of duplicate purchases with its lowest id and the excess amount charged.

    Different installments of one plan are not duplicates.
    """
    duplicate_key = (*_CARD_MERCHANT_KEY, "data_completa", "valor_brl")
    return (
        join_purchase_date(warehouse, filter_purchases(warehouse.fact))
        .groupBy(*duplicate_key, "num_parcela", "total_parcelas")
        .agg(
            F.min("id_transacao").alias("id_transacao"), count("*").alias("qtd_linhas")
        )
        .filter("qtd_linhas > 1")
        .selectExpr(
            "id_transacao",
            *duplicate_key,
            "qtd_linhas",
            f"CAST(valor_brl * (qtd_linhas - 1) AS {MONEY_TOTAL}) AS valor_excedente",
        )
    )


def match_refunds(warehouse: Warehouse) -> DataFrame:
    """Match each credit to the purchase it reverses, if any.

    A credit matches the latest unmatched purchase with the same card, merchant and amount on or
    before its date. This is bracket matching, with purchases opening and credits closing: matched
    lines are adjacent at the same nesting depth. Each depth has at most one purchase and one credit
    per day, so window partitions stay small even with many identical lines.
    """
    match_key = [*_CARD_MERCHANT_KEY, "_amount"]
    lines = warehouse.fact.filter("valor_brl != 0").selectExpr(
        "id_transacao",
        "id_data",
        *_CARD_MERCHANT_KEY,
        "valor_brl",
        "abs(valor_brl) AS _amount",
        "valor_brl < 0 AS _is_credit",
    )
    credit_keys = materialize_unless_small(
        filter_credits(lines).select(*match_key).distinct(), "credited"
    )
    candidates = join_purchase_date(
        warehouse, lookup(lines, credit_keys, match_key, "left_semi")
    )

    order_by = ["data_completa", "_is_credit", "id_transacao"]
    depth_df = with_running_totals(
        candidates, match_key, order_by, {"_depth": "if(_is_credit, -1, 1)"}
    )
    depth_window = Window.partitionBy(
        *match_key, expr("_depth + int(_is_credit)")
    ).orderBy(*order_by)
    paired_df = depth_df.select(
        "id_transacao",
        "valor_brl",
        lag("id_transacao").over(depth_window).alias("id_compra"),
        datediff("data_completa", lag("data_completa").over(depth_window)).alias(
            "dias"
        ),
    )
    credit_lines = join_dimension_attributes(
        warehouse, filter_credits(lines), ["data_completa"], keep_orphans=True
    )
    undated_credits = credit_lines.filter("data_completa IS NULL").select(
        "id_transacao", "valor_brl"
    )
    all_credits = filter_credits(paired_df).unionByName(
        undated_credits, allowMissingColumns=True
    )
    return all_credits.withColumnRenamed("id_transacao", "id_estorno")


def net_spend(warehouse: Warehouse) -> DataFrame:
    """Return monthly spend per holder net of refunds, with bill payments reported separately.

    A credit is classified as a refund if its card has any purchase at the same merchant.
    """
    group_by = ["nome_titular", "ano", "mes"]
    purchases = filter_purchases(warehouse.fact)
    purchase_keys = (
        purchases.select(*_CARD_MERCHANT_KEY)
        .distinct()
        .withColumn("_refund", lit(True))
    )
    daily_credits = (
        filter_credits(warehouse.fact)
        .groupBy(*_CARD_MERCHANT_KEY, "id_data")
        .agg(F.sum("valor_brl").alias("valor_brl"))
    )
    classified_credits = daily_credits.join(purchase_keys, _CARD_MERCHANT_KEY, "left")
    lines = classified_credits.unionByName(
        purchases.select("id_titular", "id_data", "valor_brl"), allowMissingColumns=True
    )
    return (
        aggregate_totals(warehouse, lines, [*group_by, "_refund"])
        .groupBy(*group_by)
        .agg(
            money_sum("coalesce(total_gasto, 0)").alias("total_gasto"),
            money_sum("if(_refund, total_estornos, 0)").alias("total_reembolsos"),
            money_sum("if(_refund, 0, coalesce(total_estornos, 0))").alias(
                "total_pagamentos"
            ),
        )
        .selectExpr(
            "*",
            f"CAST(total_gasto + total_reembolsos AS {MONEY_TOTAL}) AS gasto_liquido",
        )
    )


def recurring_charges(warehouse: Warehouse, min_months: int = 3) -> DataFrame:
    """Detect subscriptions: runs of consecutive months with the same card, merchant and price.

    USD prices are compared in USD, so exchange rate changes do not end a run.
    """
    price_key = [*_CARD_MERCHANT_KEY, "moeda", "preco"]
    upfront_purchases = filter_purchases(
        warehouse.fact.filter("total_parcelas = 1")
    ).selectExpr(
        "*",
        "if(valor_usd > 0, 'USD', 'BRL') AS moeda",
        "if(valor_usd > 0, valor_usd, valor_brl) AS preco",
    )
    # Few lines share a price and month, so partial aggregation would hold nearly all of a task's
    # rows in memory. Repartition first, and salt the key so that a hot price causes no skew.
    num_partitions = estimate_partition_count(warehouse.fact)
    salt = pmod(xxhash64("id_transacao"), lit(num_partitions))
    monthly_charges = (
        join_purchase_date(warehouse, upfront_purchases)
        .withColumns({"_month": month_index("data_completa"), "_share": salt})
        .repartition(num_partitions, *price_key, "_share")
        .groupBy(*price_key, "_month", "_share")
        .agg(
            F.min("data_completa").alias("_first"),
            F.max("data_completa").alias("_last"),
            count("*").alias("_lines"),
            F.sum("valor_brl").alias("_amount"),
        )
        .repartition(num_partitions, *price_key)
        .groupBy(*price_key, "_month")
        .agg(
            F.min("_first").alias("_first"),
            F.max("_last").alias("_last"),
            F.sum("_lines").alias("_lines"),
            F.sum("_amount").alias("_amount"),
        )
    )
    run_id = col("_month") - row_number().over(
        Window.partitionBy(*price_key).orderBy("_month")
    )
    return (
        monthly_charges.withColumn("_run", run_id)
        .groupBy(*price_key, "_run")
        .agg(
            expr("min(_first) AS primeira_data"),
            expr("max(_last) AS ultima_data"),
            expr("int(count(*)) AS qtd_meses"),
            expr("sum(_lines) AS qtd_cobrancas"),
            money_sum("_amount").alias("total_gasto"),
        )
        .filter(col("qtd_meses") >= min_months)
        .drop("_run")
    )


def subscription_price_changes(warehouse: Warehouse) -> DataFrame:
    """Return subscription price changes with their annualized impact.

    A change is reported only when exactly one of a card's subscriptions at the merchant ends in a
    month and exactly one begins in the next, so that the match is unambiguous.
    """
    boundaries = recurring_charges(warehouse).selectExpr(
        *_CARD_MERCHANT_KEY,
        "moeda",
        """stack(2, add_months(ultima_data, 1), preco, NULL, primeira_data, NULL, preco)
           AS (_date, _old, _new)""",
    )
    transitions = boundaries.groupBy(
        *_CARD_MERCHANT_KEY, "moeda", month_start("_date").alias("inicio_mes")
    ).agg(
        F.max("_old").alias("preco_anterior"),
        F.max("_new").alias("preco_novo"),
        expr("count(_old) = 1 AND count(_new) = 1 AS _clear"),
    )
    price_delta = "(preco_novo - preco_anterior)"
    return (
        transitions.filter("_clear")
        .drop("_clear")
        .withColumn("variacao", safe_divide(price_delta, "preco_anterior"))
        .withColumn("impacto_anual", expr(f"CAST(12 * {price_delta} AS {MONEY_TOTAL})"))
    )
