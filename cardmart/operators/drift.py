"""Pre-load data drift checks for name changes that would split a card or category into several."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regexp_replace, struct, translate, upper

from cardmart.operators.joins import lookup
from cardmart.operators.star import aggregate_totals
from cardmart.schema import CATEGORY, HOLDER
from cardmart.session import materialize, materialize_unless_small
from cardmart.warehouse import Warehouse

# Accented uppercase letters used in Portuguese names, and their unaccented equivalents.
_ACCENTED = "ÁÀÂÃÇÉÊÍÓÔÕÚÜ"
_PLAIN = "AAAACEEIOOOUU"


def card_spelling_variants(clean_df: DataFrame) -> DataFrame:
    """Return each variant spelling of a card along with its canonical (most frequent) spelling.

    Spellings match when they differ only in case, accents, whitespace or leading zeros in the card
    suffix. A load would assign each variant its own surrogate key.
    """
    unaccented_name = translate(upper("nome_titular"), _ACCENTED, _PLAIN)
    normalized_keys = {
        "_name": regexp_replace(unaccented_name, r"[\p{M}\p{Z}\s]+", ""),
        "_suffix": regexp_replace("final_cartao", "^0+(.)", "$1"),
    }
    spellings_df = materialize(
        clean_df.groupBy(*HOLDER.key).count().withColumns(normalized_keys), "spellings"
    )
    canonical_df = (
        spellings_df.groupBy(*normalized_keys)
        .agg(
            F.min(struct(-col("count"), *HOLDER.key)).alias("_usual"),
            count("*").alias("_spellings"),
        )
        .filter("_spellings > 1")
    )
    return (
        lookup(
            spellings_df,
            materialize_unless_small(canonical_df, "usual-spellings"),
            list(normalized_keys),
        )
        .selectExpr(
            *HOLDER.key,
            "count AS qtd_linhas",
            "_usual.nome_titular AS nome_usual",
            "_usual.final_cartao AS final_usual",
        )
        .filter("nome_titular != nome_usual OR final_cartao != final_usual")
    )


def category_renames(warehouse: Warehouse, clean_df: DataFrame) -> DataFrame:
    """Return stored categories missing from the incoming lines, with the name that replaced each.

    A name counts as the replacement when it is not in the warehouse and covers more than half of
    the old category's merchants that appear in the incoming lines. ``fracao`` is that share.
    """
    pair_columns = ["nome_estabelecimento", "nome_categoria"]
    incoming_pairs_df = materialize(
        clean_df.select(*pair_columns).distinct(), "merchant-categories"
    )
    incoming_names_df = incoming_pairs_df.select("nome_categoria").distinct()
    stored_names_df = warehouse[CATEGORY.table].select("nome_categoria").distinct()

    def filter_by_category(pairs_df: DataFrame, names_df: DataFrame) -> DataFrame:
        matched_df = lookup(
            pairs_df,
            materialize_unless_small(names_df, "category-names"),
            CATEGORY.key,
            "left_semi",
        )
        return matched_df.select(*pair_columns)

    stored_pairs_df = aggregate_totals(warehouse, warehouse.fact, pair_columns).select(
        *pair_columns
    )
    removed_df = filter_by_category(
        stored_pairs_df, stored_names_df.subtract(incoming_names_df)
    ).toDF("_merchant", "categoria_anterior")
    added_df = filter_by_category(
        incoming_pairs_df, incoming_names_df.subtract(stored_names_df)
    ).toDF("_merchant", "categoria_nova")
    # The group with a null categoria_nova counts all of the old category's active merchants.
    active_merchants_df = incoming_pairs_df.selectExpr(
        "nome_estabelecimento AS _merchant"
    ).distinct()
    transitions_df = (
        removed_df.join(
            added_df.unionByName(active_merchants_df, allowMissingColumns=True),
            "_merchant",
        )
        .groupBy("categoria_anterior", "categoria_nova")
        .agg(count("*").alias("qtd_estabelecimentos"))
    )
    active_merchant_count = F.max("qtd_estabelecimentos").over(
        Window.partitionBy("categoria_anterior")
    )
    shares_df = transitions_df.withColumn(
        "fracao", col("qtd_estabelecimentos") / active_merchant_count
    )
    return shares_df.filter("categoria_nova IS NOT NULL AND fracao > 0.5")
