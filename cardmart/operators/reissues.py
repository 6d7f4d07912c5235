"""Reissued (corrected) statements. Each version in the feed is a full snapshot of its file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by

from cardmart.functions.bitmasks import block_of
from cardmart.functions.money import money_sum
from cardmart.operators.cleaning import clean_statements, normalize_amounts
from cardmart.operators.joins import lookup
from cardmart.schema import LINE_KEY, MONEY_TOTAL, NATURAL_KEYS, TEXT_COLUMNS
from cardmart.session import materialize_unless_small

VERSION_KEY = ("arquivo_origem", "versao")
VERSIONED_COLUMNS = (*LINE_KEY, "versao", *TEXT_COLUMNS)

_CHARGE_KEY = (*NATURAL_KEYS, "num_parcela", "total_parcelas", "valor_brl")


def with_initial_version(lines_df: DataFrame) -> DataFrame:
    """Mark the original statement lines as version 1 of their files."""
    return lines_df.withColumn("versao", lit(1)).select(*VERSIONED_COLUMNS)


def get_latest_versions(versioned_df: DataFrame) -> DataFrame:
    """Return the highest version number of each file."""
    return materialize_unless_small(
        versioned_df.groupBy("arquivo_origem").agg(F.max("versao").alias("versao")),
        "versions",
    )


def get_lines_for_versions(reissues_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return the lines of the given versions, deduplicating repeated deliveries."""
    deduplicated_df = reissues_df.select(*VERSIONED_COLUMNS).distinct()
    matched_df = lookup(
        deduplicated_df,
        versions_df.select(*VERSION_KEY),
        VERSION_KEY,
        "left_semi",
        probe=reissues_df,
    )
    return matched_df.select(*VERSIONED_COLUMNS)


def reissue_changes(lines_df: DataFrame, reissues_df: DataFrame) -> DataFrame:
    """Return the charges whose count differs between a file's original and latest versions.

    Both sides are compared as multisets of cleaned charges, so line order and padding are ignored.
    """
    latest_versions_df = get_latest_versions(reissues_df)
    originals_df = lookup(
        lines_df,
        latest_versions_df.select("arquivo_origem"),
        ["arquivo_origem"],
        "left_semi",
    )
    before_df = originals_df.selectExpr(
        "arquivo_origem", *TEXT_COLUMNS, "false AS _reissued"
    )
    after_df = get_lines_for_versions(reissues_df, latest_versions_df).selectExpr(
        "arquivo_origem", *TEXT_COLUMNS, "true AS _reissued"
    )
    return (
        clean_statements(before_df.unionByName(after_df))
        .groupBy("arquivo_origem", *_CHARGE_KEY)
        .agg(
            expr("count_if(NOT _reissued) AS qtd_antes"),
            expr("count_if(_reissued) AS qtd_depois"),
        )
        .filter("qtd_antes != qtd_depois")
        .selectExpr(
            "*",
            f"CAST(valor_brl * (qtd_depois - qtd_antes) AS {MONEY_TOTAL}) AS diferenca_brl",
        )
    )


def block_totals(reissues_df: DataFrame) -> DataFrame:
    """Compute the distinct line count and net amount per 64-line block of each file version.

    Each block's set of lines stays small regardless of file length, and deduplicates repeated
    deliveries before any shuffle. Also works on streaming DataFrames.
    """
    distinct_lines_expr = "collect_set(struct(linha_origem, valor_brl))"
    sum_lambda = f"(total, line) -> CAST(total + line.valor_brl AS {MONEY_TOTAL})"
    return (
        normalize_amounts(reissues_df)
        .groupBy(*VERSION_KEY, block_of("linha_origem").alias("bloco"))
        .agg(
            expr(f"size({distinct_lines_expr}) AS qtd_linhas"),
            expr(
                f"aggregate({distinct_lines_expr}, CAST(0 AS {MONEY_TOTAL}), {sum_lambda}) AS total_brl"
            ),
        )
    )


def current_totals(block_totals_df: DataFrame) -> DataFrame:
    """Roll up ``block_totals`` to each file's latest version, its totals and the version count."""
    return (
        block_totals_df.groupBy(*VERSION_KEY)
        .agg(
            F.sum("qtd_linhas").alias("qtd_linhas"),
            money_sum("total_brl").alias("total_brl"),
        )
        .groupBy("arquivo_origem")
        .agg(
            F.max("versao").alias("versao"),
            count("*").alias("qtd_versoes"),
            max_by("qtd_linhas", "versao").alias("qtd_linhas"),
            max_by("total_brl", "versao").alias("total_brl"),
        )
    )
