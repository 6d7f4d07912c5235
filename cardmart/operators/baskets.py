"""Market basket analysis. A basket is the set of categories of one card in one month."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    sort_array,
)

from cardmart.functions.dates import month_start
from cardmart.operators.joins import lookup
from cardmart.operators.star import join_purchase_date, filter_purchases
from cardmart.schema import CATEGORY, NO_CATEGORY
from cardmart.session import materialize
from cardmart.warehouse import Warehouse


def frequent_category_sets(
    warehouse: Warehouse, min_support: Fraction = Fraction(1, 20), max_size: int = 4
) -> DataFrame:
    """Return itemsets of up to ``max_size`` categories with support of at least ``min_support``.

    The placeholder for missing categories is excluded.
    """
    # Dimension rows with the same category name map to a single item id.
    item_id = F.min(CATEGORY.id).over(Window.partitionBy("nome_categoria"))
    valid_categories = warehouse[CATEGORY.table].filter(
        col("nome_categoria") != NO_CATEGORY
    )
    items = valid_categories.withColumn("_item", item_id)

    baskets = materialize(_count_distinct_baskets(warehouse, items), "baskets")
    basket_count = baskets.select(F.sum("_copies")).first()[0] or 0
    item_names = items.filter(f"{CATEGORY.id} = _item").select(
        "_item", "nome_categoria"
    )
    return (
        _mine_frequent_itemsets(baskets, ceil(basket_count * min_support), max_size)
        .withColumn("_item", explode("_set"))
        .join(item_names, "_item")
        .groupBy("_set", "qtd_cestas")
        .agg(sort_array(collect_list("nome_categoria")).alias("_names"))
        .selectExpr(
            "array_join(_names, ' | ') AS categorias",
            "size(_set) AS tamanho",
            "qtd_cestas",
            f"qtd_cestas / {basket_count}L AS suporte",
        )
    )


def _count_distinct_baskets(warehouse: Warehouse, items: DataFrame) -> DataFrame:
    """Return each distinct basket as sorted ``_items``, with its frequency in ``_copies``."""
    purchases = join_purchase_date(warehouse, filter_purchases(warehouse.fact))
    return (
        lookup(purchases, items, [CATEGORY.id], probe=warehouse.fact)
        .groupBy("id_titular", month_start("data_completa"))
        .agg(sort_array(collect_set("_item")).alias("_items"))
        .groupBy("_items")
        .agg(count("*").alias("_copies"))
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Mine frequent itemsets level by level with Apriori (Agrawal and Srikant, 1994).

    Unlike FP-growth, this stops at ``max_size``, so very large baskets cannot cause a combinatorial
    explosion.
    """
    levels, item_columns = [], []
    # One row per basket and frequent prefix, with the items that sort after the prefix's last item.
    prefixes = baskets
    for size in range(1, max_size + 1):
        item_columns.append(f"_item_{size}")
        candidates = prefixes.selectExpr(
            "*", f"posexplode(_items) AS (_at, {item_columns[-1]})"
        )
        counts = candidates.groupBy(*item_columns).agg(
            F.sum("_copies").alias("qtd_cestas")
        )
        frequent_itemsets = materialize(
            counts.filter(col("qtd_cestas") >= min_count), "frequent-sets"
        )
        levels.append(
            frequent_itemsets.select(array(*item_columns).alias("_set"), "qtd_cestas")
        )
        prefixes = lookup(
            candidates,
            frequent_itemsets.select(*item_columns),
            item_columns,
            "left_semi",
        ).selectExpr(
            *item_columns, "_copies", "slice(_items, _at + 2, size(_items)) AS _items"
        )
    return reduce(DataFrame.unionByName, levels)
