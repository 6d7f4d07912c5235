"""Effective cost of US dollar purchases and validation of their stated exchange rates."""

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from cardmart.functions.money import safe_divide
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import exact_quantiles, with_running_totals
from cardmart.operators.star import (
    filter_foreign_lines,
    filter_purchases,
    join_dimension_attributes,
)
from cardmart.schema import MONEY_TOTAL
from cardmart.session import materialize_unless_small
from cardmart.warehouse import Warehouse


def foreign_purchase_costs(warehouse: Warehouse) -> DataFrame:
    """Match each USD purchase to its fee line and compute the exchange rate including the fee.

    A fee line has the same card, date and merchant as the purchase but no USD amount. When several
    lines share that key, purchases and fees are paired by rank in descending order of BRL amount.
    """
    match_keys = ["id_titular", "id_data", "id_estabelecimento"]
    lines_df = (
        filter_purchases(warehouse.fact)
        .filter("valor_usd >= 0")
        .selectExpr(
            "id_transacao",
            *match_keys,
            "valor_usd",
            "valor_brl",
            "valor_usd = 0 AS _is_fee",
        )
    )
    foreign_keys_df = materialize_unless_small(
        filter_foreign_lines(lines_df).select(*match_keys).distinct(), "visits-abroad"
    )
    ranked_df = with_running_totals(
        lookup(lines_df, foreign_keys_df, match_keys, "left_semi"),
        [*match_keys, "_is_fee"],
        [desc("valor_brl"), "id_transacao"],
        {"_rank": "1"},
    )
    pairs_df = ranked_df.groupBy(*match_keys, "_rank").agg(
        *(
            expr(f"max({name}) FILTER (WHERE NOT _is_fee) AS {name}")
            for name in ("id_transacao", "valor_usd", "valor_brl")
        ),
        expr("max(id_transacao) FILTER (WHERE _is_fee) AS id_tarifa"),
        expr("max(valor_brl) FILTER (WHERE _is_fee) AS valor_tarifa"),
        expr(f"CAST(sum(valor_brl) AS {MONEY_TOTAL}) AS custo_total"),
    )
    return (
        filter_foreign_lines(pairs_df)
        .drop(*match_keys, "_rank")
        .withColumn("cotacao_efetiva", safe_divide("custo_total", "valor_usd"))
    )


def exchange_rate_audit(
    warehouse: Warehouse, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return the stated, implied and daily median exchange rates for each USD line.

    A line is flagged ``divergente`` when it has no rate, or when its BRL amount deviates from the
    converted USD amount by more than the relative ``tolerance``.
    """
    lines_df = join_dimension_attributes(
        warehouse,
        filter_foreign_lines(warehouse.fact),
        ["data_completa"],
        keep_orphans=True,
    )
    valid_rates_df = lines_df.filter("data_completa IS NOT NULL AND cotacao > 0")
    medians_df = exact_quantiles(
        valid_rates_df, ["data_completa"], "cotacao", {"cotacao_do_dia": Fraction(1, 2)}
    )
    numerator, denominator = tolerance.as_integer_ratio()
    expected_brl = "valor_usd * cotacao"
    exceeds_tolerance = f"abs(abs(valor_brl) - {expected_brl}) * {denominator} > {expected_brl} * {numerator}"
    return lookup(
        lines_df,
        materialize_unless_small(medians_df, "daily-rates"),
        ["data_completa"],
        "left",
    ).select(
        "id_transacao",
        "data_completa",
        "cotacao",
        safe_divide("abs(valor_brl)", "valor_usd").alias("cotacao_implicita"),
        expr(f"cotacao <= 0 OR {exceeds_tolerance}").alias("divergente"),
        "cotacao_do_dia",
    )
