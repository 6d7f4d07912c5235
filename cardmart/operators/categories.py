"""Merchant category history, imputation of missing categories and per-category outliers."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lag, lead

from cardmart.functions.dates import month_start
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import exact_quantiles
from cardmart.operators.star import filter_purchases, join_dimension_attributes
from cardmart.schema import CATEGORY, MERCHANT, NO_CATEGORY, NO_MERCHANT
from cardmart.session import materialize_unless_small
from cardmart.warehouse import Warehouse


def most_frequent_category(count_column: str = "count") -> Column:
    """Return an aggregate that selects the highest-count category, breaking ties by name."""
    return expr(f"min(struct(-{count_column}, nome_categoria)).nome_categoria")


def merchant_category_history(warehouse: Warehouse) -> DataFrame:
    """Return each merchant's category history as contiguous validity periods (SCD Type 2).

    The current period has a null ``valido_ate``. Each month is assigned the category with the most
    purchases, and months without purchases do not end a period.
    """
    attributes = ["data_completa", "nome_categoria"]
    monthly_categories = (
        join_dimension_attributes(
            warehouse, filter_purchases(warehouse.fact), attributes
        )
        .filter(f"data_completa IS NOT NULL AND nome_categoria != '{NO_CATEGORY}'")
        .groupBy(
            MERCHANT.id, month_start("data_completa").alias("_month"), "nome_categoria"
        )
        .count()
        # At most months x categories rows per merchant remain; later steps reuse this partitioning.
        .repartition(MERCHANT.id)
        .groupBy(MERCHANT.id, "_month")
        .agg(
            most_frequent_category().alias("nome_categoria"),
            F.sum("count").alias("_lines"),
        )
    )
    merchant_window = Window.partitionBy(MERCHANT.id).orderBy("_month")
    has_changed = lag("nome_categoria").over(merchant_window) != col("nome_categoria")
    periods = (
        monthly_categories.withColumn("_changed", has_changed)
        .withColumn("_period", count_if("_changed").over(merchant_window))
        .groupBy(MERCHANT.id, "_period", "nome_categoria")
        .agg(F.min("_month").alias("_month"), F.sum("_lines").alias("qtd_compras"))
    )
    return periods.select(
        MERCHANT.id,
        col("_month").alias("valido_de"),
        lead("_month").over(merchant_window).alias("valido_ate"),
        "nome_categoria",
        "qtd_compras",
    )


def fill_missing_categories(warehouse: Warehouse) -> DataFrame:
    """Impute missing categories in the fact table with the merchant's most frequent category.

    ``preenchida`` flags the imputed rows. Placeholder descriptors are skipped because they
    represent many different merchants.
    """
    join_keys = [MERCHANT.id, CATEGORY.id]
    is_missing = col("nome_categoria") == NO_CATEGORY
    most_frequent = F.min(expr(f"if(_missing, NULL, struct(-count, {CATEGORY.id}))"))
    valid_merchants = warehouse[MERCHANT.table].filter(
        ~col("nome_estabelecimento").isin(NO_MERCHANT, "")
    )
    imputations = (
        join_dimension_attributes(warehouse, warehouse.fact, CATEGORY.key)
        .groupBy(*join_keys, is_missing.alias("_missing"))
        .count()
        .withColumn(
            "_usual", most_frequent.over(Window.partitionBy(MERCHANT.id))[CATEGORY.id]
        )
        .filter("_missing AND _usual IS NOT NULL")
        .join(valid_merchants, MERCHANT.id, "left_semi")
        .select(*join_keys, "_usual")
    )
    return (
        lookup(
            warehouse.fact,
            materialize_unless_small(imputations, "category-repairs"),
            join_keys,
            "left",
        )
        .withColumn(CATEGORY.id, coalesce("_usual", CATEGORY.id))
        .selectExpr(*warehouse.fact.columns, "_usual IS NOT NULL AS preenchida")
    )


def purchase_outliers(warehouse: Warehouse, iqr_multiplier: int = 3) -> DataFrame:
    """Return purchases more than ``iqr_multiplier`` IQRs above their category's upper quartile."""
    enriched_df = join_dimension_attributes(
        warehouse, filter_purchases(warehouse.fact), CATEGORY.key
    )
    purchases = enriched_df.select("id_transacao", "nome_categoria", "valor_brl")
    probabilities = {"quartil_1": Fraction(1, 4), "quartil_3": Fraction(3, 4)}
    quartiles = materialize_unless_small(
        exact_quantiles(purchases, CATEGORY.key, "valor_brl", probabilities),
        "quartiles",
    )
    return (
        lookup(purchases, quartiles, CATEGORY.key)
        .filter(f"valor_brl > quartil_3 + {iqr_multiplier} * (quartil_3 - quartil_1)")
        .select(*purchases.columns, *probabilities)
    )
