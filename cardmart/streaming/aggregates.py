"""Streaming aggregations that maintain totals, rankings and alerts from a stream of raw lines.

An installment can update a month that is a year and a half old, and statements arrive weeks late,
so none of these streams uses a watermark. Results are independent of micro-batch boundaries, input
order and restarts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    desc,
    expr,
    lit,
    month,
    year,
)

from cardmart.functions.money import money_sum, safe_divide
from cardmart.functions.paths import extract_account, extract_due_date
from cardmart.operators.cleaning import clean_statements, with_pushdown_barrier
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import top_n_per_group
from cardmart.operators.reissues import VERSION_KEY, block_totals, current_totals
from cardmart.operators.star import filter_purchases
from cardmart.schema import NO_CATEGORY
from cardmart.session import materialize
from cardmart.sources.store import TableStore
from cardmart.streaming.runner import Stream

HOLDER_MONTHS = "gasto_titular_mes"
TOP_MERCHANTS = "maiores_estabelecimentos"
REISSUED_BLOCKS = "blocos_reemitidos"
CURRENT_STATEMENTS = "faturas_vigentes"
DUPLICATE_ALERTS = "cobrancas_repetidas"
DAILY_ARRIVALS = "recebimentos_diarios"


def _build_upsert_stream(
    table: str, aggregated_df: DataFrame, key_columns: Sequence[str]
) -> Stream:
    return Stream(
        table,
        aggregated_df,
        "update",
        lambda store, batch_df: store.upsert(table, batch_df, key_columns),
    )


def _extract_dated_purchases(lines_df: DataFrame) -> DataFrame:
    clean_df = with_pushdown_barrier(
        clean_statements(lines_df), "valor_brl", "data_completa"
    )
    return filter_purchases(clean_df).filter("data_completa IS NOT NULL")


def holder_month_spend(lines_df: DataFrame) -> Stream:
    """Aggregate spend and refund metrics by cardholder and purchase month."""
    key_columns = ["nome_titular", "ano", "mes"]
    purchase_amount = "if(valor_brl > 0, valor_brl, NULL)"
    monthly_df = (
        clean_statements(lines_df)
        .groupBy(*key_columns)
        .agg(
            expr(f"nullif(count({purchase_amount}), 0) AS qtd_compras"),
            money_sum(purchase_amount).alias("total_gasto"),
            safe_divide(f"sum({purchase_amount})", f"count({purchase_amount})").alias(
                "ticket_medio"
            ),
            money_sum("if(valor_brl < 0, valor_brl, NULL)").alias("total_estornos"),
        )
        .filter("total_gasto IS NOT NULL OR total_estornos IS NOT NULL")
    )
    return _build_upsert_stream(HOLDER_MONTHS, monthly_df, key_columns)


def top_merchants(lines_df: DataFrame, n: int = 10) -> Stream:
    """Publish the top ``n`` merchants by spend for each purchase month after every batch.

    Totals only increase, so the new top ``n`` comes from the previous top ``n`` and the top ``n``
    merchants updated in the batch. All other totals stay in the state store and are not read.
    """
    month_columns = ["ano", "mes"]
    key_columns = [*month_columns, "nome_estabelecimento"]
    metrics = ["qtd_visitas", "total_gasto"]
    totals_df = (
        _extract_dated_purchases(lines_df)
        .groupBy(*key_columns)
        .agg(
            count("*").alias("qtd_visitas"), money_sum("valor_brl").alias("total_gasto")
        )
    )

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        sort_order = [desc("total_gasto"), "nome_estabelecimento"]
        top_df = top_n_per_group(batch_df, month_columns, sort_order, n)
        if TOP_MERCHANTS in store:
            combined_df = top_df.unionByName(store.read(TOP_MERCHANTS))
            candidates_df = combined_df.groupBy(*key_columns).agg(
                *(F.max(name).alias(name) for name in metrics)
            )
            top_df = top_n_per_group(candidates_df, month_columns, sort_order, n)
        store.replace(
            TOP_MERCHANTS,
            top_df.select(*month_columns, "posicao", "nome_estabelecimento", *metrics),
        )

    return Stream(TOP_MERCHANTS, totals_df, "update", write_batch)


def reissue_upsert(reissues_df: DataFrame) -> Stream:
    """Upsert the totals of each corrected statement's latest version.

    Tolerates duplicate and out-of-order input. Blocks are clustered by due month, so a batch reads
    only the blocks of the months it corrects.
    """
    key_columns = ["arquivo_origem"]

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        due_month = coalesce(
            year(extract_due_date()) * 100 + month(extract_due_date()), lit(0)
        )
        updates_df = materialize(
            batch_df.withColumn("mes_vencimento", due_month), "changed"
        )
        block_key = ["mes_vencimento", *VERSION_KEY, "bloco"]
        store.upsert(REISSUED_BLOCKS, updates_df, block_key, block_key)

        (affected_months,) = updates_df.select(collect_set("mes_vencimento")).first()
        month_blocks_df = store.read(REISSUED_BLOCKS).filter(
            col("mes_vencimento").isin(affected_months)
        )
        blocks_df = lookup(
            month_blocks_df,
            updates_df.select(*key_columns).distinct(),
            key_columns,
            "left_semi",
        )
        store.upsert(CURRENT_STATEMENTS, current_totals(blocks_df), key_columns)

    return Stream(CURRENT_STATEMENTS, block_totals(reissues_df), "update", write_batch)


def duplicate_charges(lines_df: DataFrame) -> Stream:
    """Emit an alert for each charge billed to an account more than once, with no time limit."""
    card_columns = ["conta", "nome_titular", "final_cartao"]
    installment_columns = ["num_parcela", "total_parcelas"]
    charge_key = [
        *card_columns,
        "nome_estabelecimento",
        "data_completa",
        "valor_brl",
        *installment_columns,
    ]
    duplicates_df = (
        _extract_dated_purchases(lines_df)
        .withColumn("conta", extract_account())
        # Nearly every charge is unique, so map-side aggregation would buffer the entire scan.
        .repartition(*charge_key)
        .groupBy(*charge_key)
        .agg(
            count("*").alias("qtd_linhas"),
            F.min("arquivo_origem").alias("primeiro_arquivo"),
            F.max("arquivo_origem").alias("ultimo_arquivo"),
        )
        .filter("qtd_linhas > 1")
    )
    return _build_upsert_stream(DUPLICATE_ALERTS, duplicates_df, charge_key)


def ingest_monitor(lines_df: DataFrame) -> Stream:
    """Count total lines, late lines and lines with missing or defaulted values per arrival day."""
    daily_df = (
        clean_statements(lines_df)
        .withColumns(
            {
                "dia_recebido": col("recebido_em").cast("date"),
                "vencimento": extract_due_date(),
            }
        )
        .groupBy("dia_recebido")
        .agg(
            expr("count(*) AS qtd_linhas"),
            expr("count_if(dia_recebido > vencimento) AS qtd_atrasadas"),
            expr("count_if(data_completa IS NULL) AS qtd_sem_data"),
            expr(f"count_if(nome_categoria = '{NO_CATEGORY}') AS qtd_sem_categoria"),
            expr("count_if(num_parcela IS NULL) AS qtd_sem_parcela"),
            expr("count_if(valor_brl = 0) AS qtd_valor_zero"),
        )
    )
    return _build_upsert_stream(DAILY_ARRIVALS, daily_df, ["dia_recebido"])
