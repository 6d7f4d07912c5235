"""Forecast each card's monthly spend from its spend in previous months."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, greatest, lit

from cardmart.functions.dates import month_index
from cardmart.functions.money import money_sum
from cardmart.operators.star import join_purchase_date, filter_purchases
from cardmart.session import materialize
from cardmart.warehouse import Warehouse

_IRLS_ITERATIONS = 3
# Floor on absolute residuals, in BRL, which keeps the IRLS weights finite.
_MIN_RESIDUAL = 10.0


def forecast_card_spend(warehouse: Warehouse, month: date, lags: int = 6) -> DataFrame:
    """Return previous-month, actual and forecast spend per card with purchases before ``month``.

    A single linear model, shared by all cards, predicts a month's spend from the preceding ``lags``
    months. It is trained on every month from a card's second to the one before ``month``, so no
    later-dated data leaks into training.
    """
    if lags < 1:
        raise ValueError("a forecast needs at least one earlier month")
    features_df = materialize(
        _build_monthly_features(warehouse, month, lags), "card-months"
    )
    train_df = features_df.filter("_back > 0")
    forecast = (
        expr("double(gasto_anterior)")
        if train_df.isEmpty()
        else _fit_median_regression(train_df)
    )
    return features_df.filter("_back = 0").select(
        "id_titular",
        "gasto_anterior",
        "gasto_real",
        greatest(forecast, lit(0.0)).alias("gasto_previsto"),
    )


def _build_monthly_features(warehouse: Warehouse, month: date, lags: int) -> DataFrame:
    """Return each card's spend ``_back`` months before ``month``, with its lag features."""
    months_back = month.year * 12 + month.month - month_index("data_completa")
    card_history = (
        join_purchase_date(warehouse, filter_purchases(warehouse.fact))
        .groupBy("id_titular", months_back.alias("_back"))
        .agg(
            money_sum("valor_brl").alias("total"),
            money_sum("if(total_parcelas = 1, valor_brl, 0)").alias("upfront"),
        )
        .groupBy("id_titular")
        .agg(
            expr("max(_back) AS _oldest"),
            expr("map_from_entries(collect_list((_back, (total, upfront)))) AS _spend"),
        )
        .filter("_oldest > 0")
    )
    return card_history.withColumn(
        "_back", expr("explode(sequence(0, _oldest - 1))")
    ).selectExpr(
        "id_titular",
        "_back",
        "coalesce(_spend[_back + 1].total, 0) AS gasto_anterior",
        "coalesce(_spend[_back].total, 0) AS gasto_real",
        f"array({', '.join(_feature_expressions(lags))}) AS _features",
    )


def _feature_expressions(lags: int) -> list[str]:
    """Return SQL expressions for the lag features of total and upfront spend.

    Both get the previous month and the three-month mean. Over all lags, total spend uses the median
    and upfront spend uses the mean. Upfront spend has its own features because it is final, whereas
    late-arriving installments keep increasing the totals of past months.
    """
    offsets = range(1, lags + 1)
    total, upfront = (
        [f"double(coalesce(_spend[_back + {offset}].{field}, 0))" for offset in offsets]
        for field in ("total", "upfront")
    )
    sorted_totals = f"sort_array(array({', '.join(total)}))"
    median_terms = [
        f"{sorted_totals}[{(lags - 1) // 2}]",
        f"{sorted_totals}[{lags // 2}]",
    ]
    feature_terms = (
        total[:1],
        total[:3],
        median_terms,
        upfront[:1],
        upfront[:3],
        upfront,
    )
    return [f"({' + '.join(terms)}) / {len(terms)}" for terms in feature_terms]


def _fit_median_regression(train_df: DataFrame) -> Column:
    """Fit a least absolute error model on ``_features`` and return its prediction column.

    Uses iteratively reweighted least squares (IRLS), since squared error would let a few corporate
    cards and one-off purchases dominate the fit. A sample from n months back is weighted by 1/n,
    because spending patterns drift and the oldest months contain only late installments.
    Coefficients are rounded to six decimals so that results do not depend on summation order.
    """
    regression = LinearRegression(
        labelCol="gasto_real", weightCol="_weight", solver="normal", regParam=1e-3
    )
    vectorized_df = train_df.withColumn("features", array_to_vector(col("_features")))
    residual = array_max("_features")
    for _ in range(_IRLS_ITERATIONS):
        weight = 1 / greatest(residual, lit(_MIN_RESIDUAL)) / col("_back")
        model = regression.fit(vectorized_df.withColumn("_weight", weight))
        terms = (
            f"{coef:.6f}D * _features[{i}]" for i, coef in enumerate(model.coefficients)
        )
        prediction = expr(" + ".join([f"{model.intercept:.6f}D", *terms]))
        residual = F.abs(col("gasto_real") - prediction)
    return prediction


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Return the mean absolute error of the forecast and of a naive previous-month baseline."""
    return forecasts.selectExpr(
        "count(*) AS qtd_cartoes",
        "avg(abs(gasto_previsto - gasto_real)) AS erro_previsao",
        "avg(double(abs(gasto_anterior - gasto_real))) AS erro_repeticao",
    )
