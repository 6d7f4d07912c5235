"""Merchant spend rankings and entity resolution of merchant descriptors."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    length,
    regexp_replace,
    translate,
    xxhash64,
)

from cardmart.functions.money import money_sum, safe_divide
from cardmart.operators.graph import with_component_totals
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import with_running_totals, top_n_per_group
from cardmart.operators.star import filter_purchases, aggregate_totals
from cardmart.schema import MERCHANT, MONEY_TOTAL
from cardmart.session import materialize
from cardmart.warehouse import Warehouse

# Matches a payment processor prefix, such as "PGZ *", or anything that is not an ASCII letter.
_DESCRIPTOR_NOISE_PATTERN = r"\A[A-Za-z]{1,4} *+\*|[^A-Za-z]++"


def top_merchants_per_holder(warehouse: Warehouse, n: int = 10) -> DataFrame:
    """Return each holder's top ``n`` merchants by spend, with their share of the holder's spend."""
    group_by = ["nome_titular", "nome_estabelecimento"]
    totals_df = aggregate_totals(warehouse, filter_purchases(warehouse.fact), group_by)
    holder_merchants_df = materialize(
        totals_df.select(*group_by, "qtd_compras", "total_gasto"), "holder-merchants"
    )
    holder_totals_df = holder_merchants_df.groupBy("nome_titular").agg(
        F.sum("total_gasto").alias("_holder_total")
    )
    top_df = top_n_per_group(
        holder_merchants_df,
        ["nome_titular"],
        [desc("total_gasto"), "nome_estabelecimento"],
        n,
    )
    return top_df.join(holder_totals_df, "nome_titular").select(
        "nome_titular",
        "posicao",
        "nome_estabelecimento",
        col("qtd_compras").alias("qtd_visitas"),
        "total_gasto",
        safe_divide("total_gasto", "_holder_total").alias("fracao"),
    )


def merchant_concentration(warehouse: Warehouse) -> DataFrame:
    """Rank all merchants by spend, with cumulative spend and cumulative share."""
    totals_df = aggregate_totals(
        warehouse, filter_purchases(warehouse.fact), ["nome_estabelecimento"]
    )
    ranked_df = with_running_totals(
        totals_df.select("nome_estabelecimento", "total_gasto"),
        group_by=[],
        order_by=[desc("total_gasto"), "nome_estabelecimento"],
        totals={"posicao": "1", "total_acumulado": "total_gasto"},
    )
    return ranked_df.withColumn(
        "_all_spend", ranked_df.select(F.sum("total_gasto")).scalar()
    ).select(
        "posicao",
        "nome_estabelecimento",
        "total_gasto",
        col("total_acumulado").cast(MONEY_TOTAL),
        safe_divide("total_acumulado", "_all_spend").alias("fracao_acumulada"),
    )


def merchant_alias_groups(warehouse: Warehouse, min_letters: int = 10) -> DataFrame:
    """Return each merchant descriptor with its alias group and that group's total spend.

    A descriptor's normalized form is its letters in uppercase, without any processor prefix.
    Descriptors are linked when their forms are equal, or when both have at least ``min_letters``
    letters and differ by a single deletion. The graph has one node per form, so the branches of a
    retail chain add no edges.
    """
    letters = regexp_replace("nome_estabelecimento", _DESCRIPTOR_NOISE_PATTERN, "")
    normalized_form = translate(letters, ascii_lowercase, ascii_uppercase)
    descriptors_df = warehouse[MERCHANT.table].select(
        MERCHANT.id, normalized_form.alias("form")
    )
    min_ids_df = descriptors_df.groupBy("form").agg(F.min(MERCHANT.id).alias("node"))
    forms_df = materialize(min_ids_df, "forms").filter("form != ''")

    spend_df = (
        filter_purchases(warehouse.fact)
        .groupBy(MERCHANT.id)
        .agg(F.sum("valor_brl").alias("_spend"))
    )
    members_df = (
        lookup(descriptors_df, forms_df, ["form"], "left")
        .join(spend_df, MERCHANT.id, "left")
        .select(MERCHANT.id, coalesce("node", MERCHANT.id).alias("node"), "_spend")
    )
    aggregations = {
        "id_grupo": F.min(MERCHANT.id),
        "qtd_membros": count("*"),
        "total_grupo": money_sum("coalesce(_spend, 0)"),
    }
    edges_df = _find_single_deletion_links(forms_df, min_letters)
    return with_component_totals(members_df, edges_df, aggregations).select(
        MERCHANT.id, *aggregations
    )


def _find_single_deletion_links(forms_df: DataFrame, min_letters: int) -> DataFrame:
    """Return edges from each distinct form to the forms obtained by deleting one of its letters.

    Deletion variants are equi-joined to the other forms, avoiding an all-pairs comparison. Only the
    hash of each variant is shuffled; the few candidate matches are then verified on the full text.
    """
    eligible_df = forms_df.filter(length("form") >= min_letters).selectExpr(
        "node", "binary(form)"
    )
    longer_df = eligible_df.toDF("a", "form").filter(length("form") > min_letters)
    shorter_df = eligible_df.toDF("b", "_shorter").withColumn(
        "_hash", xxhash64("_shorter")
    )

    deletion_expr = "concat(substring(form, 1, cut - 1), substring(form, cut + 1))"
    deletions_df = (
        longer_df.selectExpr("*", "explode(sequence(1, length(form))) AS cut")
        # Deleting any letter in a run of repeated letters gives the same variant, so keep only one.
        .filter("substring(form, cut, 1) != substring(form, cut + 1, 1)").selectExpr(
            "a", "cut", f"xxhash64({deletion_expr}) AS _hash"
        )
    )
    candidates_df = lookup(
        lookup(deletions_df, shorter_df, ["_hash"]), longer_df, ["a"], probe=longer_df
    )
    return candidates_df.filter(f"{deletion_expr} = _shorter").select("a", "b")
