"""Detect anomalous purchases by scoring them against each card's spending profile.

The anomaly score is the sum of four surprisals (negative natural log probabilities). Scores rank
purchases, but are not probabilities themselves.

Profiles are aggregated over *visits* (one card, merchant, category, currency and day), so the
installments of a purchase do not inflate its frequency. Per-card estimates are leave-one-out: they
exclude the visit being scored. Cards with little history rely mostly on a prior from all cards.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, ln

from cardmart.operators.joins import lookup
from cardmart.operators.ordering import assign_surrogate_keys
from cardmart.operators.star import filter_purchases, join_dimension_attributes
from cardmart.schema import DIMENSION_IDS, NATURAL_KEYS
from cardmart.session import run_concurrently, materialize
from cardmart.warehouse import Warehouse

# Weight of the global prior, as a pseudo-count of visits.
_PRIOR_VISITS = 5
# Floor on a category's log-amount standard deviation, so that differences of a few cents are not
# flagged in fixed-price categories.
_MIN_STDDEV = 0.25

_VISIT_KEY = [*DIMENSION_IDS, "_foreign"]
_SCORE_FACTORS = ("valor", "estabelecimento", "categoria", "moeda")
_SURPRISAL_COLUMNS = {factor: f"surpresa_{factor}" for factor in _SCORE_FACTORS}

# Aggregates over visits, keyed by grain. ``_size`` is the visit's log amount.
_PROFILE_AGGREGATES = {
    ("id_categoria",): (
        "count(*) AS _category_visits",
        "avg(_size) AS _category_size",
        "stddev_pop(_size) AS _spread",
    ),
    ("id_titular",): (
        "count(*) AS _card_visits",
        "count_if(_foreign) AS _card_foreign",
        "round(sum(1 / _merchant_visits)) AS _card_merchants",
    ),
    ("id_titular", "id_categoria"): (
        "count(*) AS _own_visits",
        "sum(_size) AS _own_sizes",
    ),
}


def _smoothed_mean_expr(card_sum: str, visit_count: str, prior_mean: str) -> str:
    """Return SQL for a card's leave-one-out mean, smoothed towards ``prior_mean``."""
    return f"({card_sum} + {_PRIOR_VISITS} * {prior_mean}) / ({visit_count} - 1 + {_PRIOR_VISITS})"


def _probability_exprs() -> dict[str, str]:
    """Return SQL for the leave-one-out probability of a visit's merchant, category and currency."""
    # A new merchant is anomalous only for a card that rarely visits new merchants.
    new_merchant_rate = _smoothed_mean_expr(
        "_card_merchants - 1", "_card_visits", "0.5D"
    )
    same_currency_visits = (
        "if(_foreign, _card_foreign, _card_visits - _card_foreign) - 1"
    )
    currency_prior = (
        "if(_foreign, _all.abroad, _all.visits - _all.abroad) / _all.visits"
    )
    return {
        "estabelecimento": f"if(_merchant_visits = 1, {new_merchant_rate}, 1D)",
        "categoria": _smoothed_mean_expr(
            "_own_visits - 1", "_card_visits", "_category_visits / _all.visits"
        ),
        "moeda": _smoothed_mean_expr(
            same_currency_visits, "_card_visits", currency_prior
        ),
    }


def _score_visits(purchases: DataFrame, visits: DataFrame) -> DataFrame:
    """Return each purchase with its visit's three surprisals, expected log amount and stddev."""

    def build_profile(grain: tuple[str, ...]) -> DataFrame:
        return materialize(
            visits.groupBy(*grain).agg(*map(expr, _PROFILE_AGGREGATES[grain])), "habits"
        )

    profiles = dict(
        zip(
            _PROFILE_AGGREGATES,
            run_concurrently(visits.sparkSession, build_profile, _PROFILE_AGGREGATES),
        )
    )
    enriched_df = lookup(purchases, visits, _VISIT_KEY)
    # Join the largest table first to avoid shuffling the columns of the smaller ones.
    for grain, profile in reversed(profiles.items()):
        enriched_df = lookup(enriched_df, profile, grain, probe=purchases)
    global_counts = visits.selectExpr(
        "struct(count(*) AS visits, count_if(_foreign) AS abroad)"
    )
    return enriched_df.withColumn("_all", global_counts.scalar()).selectExpr(
        "id_transacao",
        "valor_brl",
        *_VISIT_KEY,
        f"{_smoothed_mean_expr('_own_sizes - _size', '_own_visits', '_category_size')} AS _usual_size",
        f"greatest(_spread, {_MIN_STDDEV}D) AS _spread",
        *(
            f"ln(1 / ({probability})) AS surpresa_{factor}"
            for factor, probability in _probability_exprs().items()
        ),
    )


def _with_anomaly_score(df: DataFrame) -> DataFrame:
    """Add the surprisal of the log amount (``_size``) and the sum of all four surprisals."""
    z_score = "greatest(_size - _usual_size, 0) / _spread"
    surprisals = df.withColumn("surpresa_valor", expr(f"pow({z_score}, 2) / 2"))
    return surprisals.withColumn(
        "pontuacao", F.round(expr(" + ".join(_SURPRISAL_COLUMNS.values())), 6)
    )


def compute_anomaly_scores(warehouse: Warehouse) -> DataFrame:
    """Return every purchase with its surprisal for each score factor.

    ``pontuacao`` is their sum, ``motivo`` names the largest factor, and ``valor_tipico`` is the
    card's typical amount in that category. Only above-typical amounts add to the score.
    """
    purchases = filter_purchases(warehouse.fact).selectExpr(
        "id_transacao", *DIMENSION_IDS, "valor_brl", "valor_usd > 0 AS _foreign"
    )
    card_merchant_window = Window.partitionBy("id_titular", "id_estabelecimento")
    visits = (
        purchases.groupBy(*_VISIT_KEY)
        .agg(ln(F.max("valor_brl")).alias("_size"))
        .withColumn("_merchant_visits", count("*").over(card_merchant_window))
    )
    scored_df = _score_visits(purchases, materialize(visits, "visits"))
    log_amount_df = scored_df.withColumn("_size", ln("valor_brl"))

    when_clauses = " ".join(
        f"WHEN {column} THEN '{factor}'"
        for factor, column in _SURPRISAL_COLUMNS.items()
    )
    return _with_anomaly_score(log_amount_df).selectExpr(
        "id_transacao",
        *DIMENSION_IDS,
        "valor_brl",
        "if(_foreign, 'USD', 'BRL') AS moeda",
        "round(exp(_usual_size), 2) AS valor_tipico",
        *(f"round({column}, 6) AS {column}" for column in _SURPRISAL_COLUMNS.values()),
        "pontuacao",
        f"CASE greatest({', '.join(_SURPRISAL_COLUMNS.values())}) {when_clauses} END AS motivo",
    )


def score_unusual_purchases(
    warehouse: Warehouse, alert_share: float = 0.01, min_score: float = 0
) -> DataFrame:
    """Return all purchases with their natural keys, ranked by descending anomaly score.

    ``alerta`` flags purchases in the top ``alert_share`` (rounded up to a whole row) that score at
    least ``min_score``. Ties are broken by transaction id.
    """
    scored_df = compute_anomaly_scores(warehouse)
    ranked_df = assign_surrogate_keys(
        scored_df, [desc("pontuacao"), "id_transacao"], "posicao"
    )
    is_top_ranked = col("posicao") <= math.ceil(
        round(alert_share * ranked_df.count(), 6)
    )
    alert = (is_top_ranked & (col("pontuacao") >= min_score)).alias("alerta")
    detail_columns = [name for name in scored_df.columns if not name.startswith("id_")]
    enriched_df = join_dimension_attributes(
        warehouse, ranked_df, NATURAL_KEYS, keep_orphans=True, stored_ids=ranked_df
    )
    return enriched_df.select(
        "posicao", alert, "id_transacao", "id_titular", *NATURAL_KEYS, *detail_columns
    )
