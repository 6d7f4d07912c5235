"""Predict a merchant's category from its descriptor alone."""

from functools import reduce

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    HashingTF,
    IndexToString,
    RegexTokenizer,
    StringIndexerModel,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, pmod, xxhash64

from cardmart.operators.categories import most_frequent_category
from cardmart.operators.star import filter_purchases, aggregate_totals
from cardmart.schema import MERCHANT, NO_CATEGORY
from cardmart.session import run_concurrently, materialize
from cardmart.warehouse import Warehouse

_NGRAM_LENGTH = 5
# Number of model weights per category, independent of the number of merchants.
_NUM_FEATURES = 2**15


def observed_categories(warehouse: Warehouse) -> DataFrame:
    """Return each merchant with its most frequent known purchase category, or null if none."""
    counts = aggregate_totals(
        warehouse, filter_purchases(warehouse.fact), [MERCHANT.id, "nome_categoria"]
    )
    labels = (
        counts.filter(col("nome_categoria") != NO_CATEGORY)
        .groupBy(MERCHANT.id)
        .agg(most_frequent_category("qtd_compras").alias("categoria_observada"))
    )
    return warehouse[MERCHANT.table].join(labels, MERCHANT.id, "left")


def classify_merchants(warehouse: Warehouse, num_folds: int = 4) -> DataFrame:
    """Return each merchant's observed category and the category predicted from its descriptor.

    The model is naive Bayes over character 5-grams, which are robust to truncation and missing
    spaces in card descriptors. Merchants are hashed into ``num_folds`` folds, and each fold is
    predicted by a model trained on the others to avoid label leakage.
    """
    fold = pmod(xxhash64(MERCHANT.id), lit(num_folds)).alias("_fold")
    features_df = _with_features(observed_categories(warehouse))
    passthrough_columns = [MERCHANT.id, "categoria_observada"]
    examples = materialize(
        features_df.select(*passthrough_columns, "features", fold), "merchant-examples"
    )

    def predict_fold(held_out_fold: int) -> DataFrame:
        train_df = examples.filter(
            f"_fold != {held_out_fold} AND categoria_observada IS NOT NULL"
        )
        fold_predictions = _fit_and_predict(
            train_df, examples.filter(f"_fold = {held_out_fold}")
        )
        return fold_predictions.select(*passthrough_columns, "categoria_prevista")

    predictions = run_concurrently(
        examples.sparkSession, predict_fold, range(num_folds)
    )
    return reduce(DataFrame.unionByName, predictions)


def _with_features(merchants: DataFrame) -> DataFrame:
    tokenizer = RegexTokenizer(
        inputCol=MERCHANT.key[0], outputCol="_words", pattern=r"\P{L}+"
    )
    padded_text_expr = "' ' || array_join(_words, ' ') || ' '"
    ngrams = expr(
        f"regexp_extract_all({padded_text_expr}, '(?=(.{{{_NGRAM_LENGTH}}}))')"
    )
    hashing_tf = HashingTF(
        inputCol="_grams", outputCol="features", numFeatures=_NUM_FEATURES, binary=True
    )
    return hashing_tf.transform(
        tokenizer.transform(merchants).withColumn("_grams", ngrams)
    )


def _fit_and_predict(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    labels = train_df.selectExpr(
        "sort_array(collect_set(categoria_observada))"
    ).first()[0]
    if not labels:
        return test_df.withColumn("categoria_prevista", lit(None).cast("string"))
    indexer = StringIndexerModel.from_labels(labels, "categoria_observada", "label")
    classifier = NaiveBayes(smoothing=0.1, probabilityCol="", rawPredictionCol="")
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="categoria_prevista", labels=labels
    )
    return label_decoder.transform(
        classifier.fit(indexer.transform(train_df)).transform(test_df)
    )


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Return the accuracy on labelled merchants and the majority-class baseline accuracy."""
    label_counts = (
        predictions.filter("categoria_observada IS NOT NULL")
        .groupBy("categoria_observada")
        .agg(
            count("*").alias("merchants"),
            expr("count_if(categoria_prevista = categoria_observada) AS hits"),
        )
    )
    return label_counts.selectExpr(
        "coalesce(sum(merchants), 0) AS qtd_rotulados",
        "sum(hits) / sum(merchants) AS acuracia",
        "max(merchants) / sum(merchants) AS acuracia_base",
    )
