"""Jobs that run a streaming query from a folder into a target and return its output table.

Without ``every``, a job processes the available data and returns, which suits scheduled runs; the
next run on the same target resumes where it left off. With a trigger interval such as "5 minutes",
it runs until stopped. Each stream needs its own target.
"""

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.landing import Landing
from cardmart.streaming import aggregates, ingestion
from cardmart.streaming.runner import read_inbox_stream


def stream_statement_files(
    spark: SparkSession, landing: Landing | str, target: str, every: str | None = None
) -> DataFrame:
    """Append the cleaned lines of statement files as they land, processing each exactly once."""
    stream = ingestion.statement_files(
        spark, Landing.of(landing), f"{target}/arquivos_recebidos"
    )
    return stream.run(target, every)


def stream_packed_files(
    spark: SparkSession, inbox: str, target: str, every: str | None = None
) -> DataFrame:
    """Append the cleaned lines of files that arrive as rows in the ``statement_files`` schema."""
    files_df = read_inbox_stream(spark, inbox, "statement_files")
    return ingestion.packed_files(files_df).run(target, every)


def stream_warehouse_load(
    spark: SparkSession, inbox: str, target: str, every: str | None = None
) -> DataFrame:
    """Incrementally load incoming lines into a star schema with stable surrogate keys."""
    return ingestion.warehouse_load(read_inbox_stream(spark, inbox)).run(target, every)


def stream_holder_month_spend(
    spark: SparkSession, inbox: str, target: str, every: str | None = None
) -> DataFrame:
    """Maintain monthly metrics per holder, updating past months for late-arriving installments."""
    return aggregates.holder_month_spend(read_inbox_stream(spark, inbox)).run(
        target, every
    )


def stream_top_merchants(
    spark: SparkSession, inbox: str, target: str, every: str | None = None
) -> DataFrame:
    """Maintain the top ten merchants for each purchase month."""
    return aggregates.top_merchants(read_inbox_stream(spark, inbox)).run(target, every)


def stream_reissue_upsert(
    spark: SparkSession, inbox: str, target: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest totals of corrected statements from the reissue stream."""
    reissues_df = read_inbox_stream(spark, inbox, "statement_reissues")
    return aggregates.reissue_upsert(reissues_df).run(target, every)


def stream_duplicate_charges(
    spark: SparkSession, inbox: str, target: str, every: str | None = None
) -> DataFrame:
    """Maintain alerts for duplicate charges within or across statements."""
    return aggregates.duplicate_charges(read_inbox_stream(spark, inbox)).run(
        target, every
    )


def stream_ingest_monitor(
    spark: SparkSession, inbox: str, target: str, every: str | None = None
) -> DataFrame:
    """Maintain daily counts of incoming lines, late arrivals and values replaced by cleaning."""
    return aggregates.ingest_monitor(read_inbox_stream(spark, inbox)).run(target, every)
