"""Segment cards by their distribution of purchases across categories."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from cardmart.operators.categories import most_frequent_category
from cardmart.operators.star import filter_purchases, aggregate_totals
from cardmart.schema import CATEGORY, NO_CATEGORY
from cardmart.session import run_concurrently, materialize
from cardmart.warehouse import Warehouse


def build_card_profiles(warehouse: Warehouse, min_purchases: int) -> DataFrame:
    """Return cards with enough categorised purchases; ``perfil`` holds the share per category."""
    category_names = (
        warehouse[CATEGORY.table]
        .selectExpr("sort_array(collect_set(nome_categoria))")
        .scalar()
    )
    counts = aggregate_totals(
        warehouse, filter_purchases(warehouse.fact), ["id_titular", "nome_categoria"]
    )
    cards = (
        counts.filter(col("nome_categoria") != NO_CATEGORY)
        .groupBy("id_titular")
        .agg(
            F.sum("qtd_compras").alias("qtd_compras"),
            most_frequent_category("qtd_compras").alias("categoria_principal"),
            expr(
                "map_from_entries(collect_list((nome_categoria, qtd_compras))) AS _counts"
            ),
        )
        .filter(col("qtd_compras") >= min_purchases)
    )
    shares = expr("transform(_names, name -> coalesce(_counts[name], 0) / qtd_compras)")
    return (
        cards.withColumn("_names", category_names)
        .withColumn("perfil", shares)
        .drop("_names", "_counts")
    )


def segment_cards(
    warehouse: Warehouse,
    num_segments: int = 6,
    min_purchases: int = 20,
    num_runs: int = 3,
) -> DataFrame:
    """Assign each profiled card a k-means segment, using the lowest-cost of several seeded runs."""
    profiles = materialize(
        build_card_profiles(warehouse, min_purchases), "card-profiles"
    )
    if profiles.isEmpty():
        return profiles.drop("perfil").withColumn("segmento", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("perfil")))

    def fit(seed: int) -> KMeansModel:
        # The block solver fails when there are fewer distinct profiles than segments.
        k_means = KMeans(
            k=num_segments, seed=seed, tol=1e-3, solver="row", predictionCol="segmento"
        )
        return k_means.fit(features_df)

    models = run_concurrently(features_df.sparkSession, fit, range(num_runs))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("perfil", "features")
