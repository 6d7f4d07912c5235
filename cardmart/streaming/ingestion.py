"""Streaming ingestion of incoming statements."""

from collections.abc import Callable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardmart.loading import append_to_warehouse
from cardmart.operators.cleaning import clean_statements
from cardmart.operators.extraction import parse_files, rejected_files, statement_lines
from cardmart.schema import (
    FACT,
    FACT_VALUES,
    LINE_KEY,
    NATURAL_KEYS,
    REJECTED_FILES,
    TEXT_COLUMNS,
)
from cardmart.session import materialize
from cardmart.sources.landing import Landing, announce_arrivals, stream_arrivals
from cardmart.sources.store import TableStore
from cardmart.streaming.runner import Stream

CLEAN_LINES = "linhas_limpas"


def statement_files(
    spark: SparkSession,
    landing: Landing,
    notification_dir: str,
    files_per_batch: int = 100_000,
) -> Stream:
    """Append the cleaned lines of each landed statement file and quarantine unreadable files.

    New-file notifications are written to ``notification_dir``, which no other stream may share.
    """
    stream = _build_cleaning_stream(
        stream_arrivals(spark, notification_dir, files_per_batch), landing.parse
    )
    return replace(
        stream, poll=partial(announce_arrivals, spark, landing, notification_dir)
    )


def packed_files(files_df: DataFrame) -> Stream:
    """Ingest files like ``statement_files``, but from rows holding each file's path and text."""
    return _build_cleaning_stream(files_df, parse_files)


def _build_cleaning_stream(
    files_df: DataFrame, parse_fn: Callable[[DataFrame], DataFrame]
) -> Stream:
    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        parsed_df = parse_fn(batch_df)
        clean_df = clean_statements(statement_lines(parsed_df))
        store.append(REJECTED_FILES, rejected_files(parsed_df))
        store.append(
            CLEAN_LINES, clean_df.select(*LINE_KEY, *NATURAL_KEYS, *FACT_VALUES)
        )

    return Stream(CLEAN_LINES, files_df, "append", write_batch)


def warehouse_load(lines_df: DataFrame) -> Stream:
    """Incrementally load a star schema from a stream of raw lines. Assigned ids never change.

    The target may already contain a batch load, and batch appends skip files that the stream has
    ingested. A file may span micro-batches, so the stream itself appends every line it receives.
    """

    def write_batch(store: TableStore, batch_df: DataFrame) -> None:
        # Micro-batches get no column pruning; materialize so each dimension reads only its columns.
        append_to_warehouse(store, materialize(batch_df, "batch"))

    return Stream(
        FACT, lines_df.select(*LINE_KEY, *TEXT_COLUMNS), "append", write_batch
    )
