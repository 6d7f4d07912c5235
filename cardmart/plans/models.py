"""Jobs that train a model on a stored warehouse and apply it."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cardmart.models import (
    card_segments,
    merchant_categories,
    spend_forecast,
    unusual_purchases,
)
from cardmart.sources.publishing import publish
from cardmart.sources.tables import read_warehouse

log = logging.getLogger(__name__)

SUGGESTED_CATEGORIES = "categorias_sugeridas"
SPEND_FORECASTS = "previsoes_gasto"


def _publish_with_metrics(
    table: str,
    predictions_df: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    target: str | None,
) -> DataFrame:
    """Publish predictions, then log their evaluation metrics and commit them to the target."""
    store = publish(predictions_df.sparkSession, {table: predictions_df}, target)
    metrics = evaluate(store.read(table)).first().asDict()
    log.info("%s: %s", table, metrics)
    store.commit(**{table: metrics})
    return store.read(table)


def classify_merchants(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Predict a category for every merchant and report the accuracy on held-out merchants."""
    predictions_df = merchant_categories.classify_merchants(
        read_warehouse(spark, folder)
    )
    return _publish_with_metrics(
        SUGGESTED_CATEGORIES,
        predictions_df,
        merchant_categories.held_out_accuracy,
        target,
    )


def segment_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cards into six segments by their purchase category mix."""
    return card_segments.segment_cards(read_warehouse(spark, folder))


def forecast_card_spend(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    month: date = date(2024, 1, 1),
    lags: int = 6,
) -> DataFrame:
    """Forecast each card's spend for a month and compare the error with a last-month baseline."""
    forecast_df = spend_forecast.forecast_card_spend(
        read_warehouse(spark, folder), month, lags
    )
    return _publish_with_metrics(
        SPEND_FORECASTS, forecast_df, spend_forecast.forecast_errors, target
    )


def score_unusual_purchases(
    spark: SparkSession, folder: str, alert_share: float = 0.01, min_score: float = 0
) -> DataFrame:
    """Rank purchases by anomaly score relative to their card's history and flag the highest."""
    warehouse = read_warehouse(spark, folder)
    return unusual_purchases.score_unusual_purchases(warehouse, alert_share, min_score)
