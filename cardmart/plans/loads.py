"""Jobs that build and write the star schema, as full or incremental loads."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from cardmart import loading
from cardmart.operators import audit, extraction, star_schema
from cardmart.operators.star import join_dimension_attributes
from cardmart.operators.trends import category_month_summary
from cardmart.plans.cleaning import clean_statements
from cardmart.schema import (
    CATEGORY,
    DATE,
    DIMENSION_IDS,
    DIMENSIONS,
    FACT,
    FACT_VALUES,
    HOLDER,
    LINE_KEY,
    LOADED_FILES,
    MERCHANT,
    NATURAL_KEYS,
    ORIGINS,
    REJECTED_FILES,
    Dimension,
)
from cardmart.session import run_concurrently, scratch_scope
from cardmart.sources import tables
from cardmart.sources.landing import Landing, parse_folder
from cardmart.sources.store import TableStore
from cardmart.sources.tables import open_target, read_statement_lines, read_warehouse
from cardmart.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_warehouse(
    spark: SparkSession,
    landing: Landing | str,
    target: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the target's star schema with a full load of the files under a landing folder.

    Unreadable files are quarantined in the target or, if ``strict`` is set, fail the job before
    anything is overwritten. Per-file record counts are stored with the tables, and table row
    counts are logged. Returns the stored fact table with its natural keys.
    """
    store = open_target(spark, target)
    with scratch_scope():
        _load_parsed_files(store, parse_folder(spark, landing, strict=strict))
    return _read_loaded_fact(store)


def load_packed_files(
    spark: SparkSession, folder: str, target: str | None = None, strict: bool = False
) -> DataFrame:
    """Run a full load from the ``statement_files`` table, for when files are too many to list."""
    store = open_target(spark, target)
    with scratch_scope():
        files_df = tables.read_statement_files(spark, folder)
        _load_parsed_files(
            store, extraction.loadable(extraction.parse_files(files_df), folder, strict)
        )
    return _read_loaded_fact(store)


def _load_parsed_files(store: TableStore, parsed_df: DataFrame) -> None:
    warehouse = star_schema.build_warehouse(extraction.statement_lines(parsed_df))
    audit_tables = {
        LOADED_FILES: extraction.records_per_file(parsed_df),
        REJECTED_FILES: extraction.rejected_files(parsed_df),
    }
    stored = tables.write_warehouse(
        warehouse, store, {ORIGINS: warehouse[ORIGINS], **audit_tables}
    )
    for table, row_count in audit.table_counts(stored, also=audit_tables).collect():
        log.info("%s: %d rows", table, row_count)


def _read_loaded_fact(store: TableStore) -> DataFrame:
    warehouse = Warehouse(store.read)
    fact_df = join_dimension_attributes(warehouse, warehouse.fact, NATURAL_KEYS)
    return fact_df.select("id_transacao", *DIMENSION_IDS, *NATURAL_KEYS, *FACT_VALUES)


def reload_warehouse(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Rebuild the target's star schema from the staged lines, resuming any interrupted run.

    Readers see the previous warehouse until the load completes. Returns per-merchant control
    totals computed from the stored tables.
    """
    lines_df = read_statement_lines(spark, folder)
    loading.reload(
        TableStore(spark, target), lines_df, tables.compute_fingerprint(lines_df)
    )
    return audit.merchant_control_totals(read_warehouse(spark, target))


def write_warehouse(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Overwrite the target with a copy of a stored warehouse and return the copy's checksums.

    The loaded-files, lineage and quarantine tables are copied too.
    """
    return audit.table_checksums(
        tables.copy_warehouse(folder, open_target(spark, target))
    )


def build_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension from the observed dates; unparseable dates share a null row."""
    return star_schema.build_dimension(clean_statements(spark, folder), DATE)


def build_dim_holder(spark: SparkSession, folder: str) -> DataFrame:
    """Build the holder dimension, with one row per name and card suffix."""
    return star_schema.build_dimension(clean_statements(spark, folder), HOLDER)


def build_dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category dimension, with a single placeholder for uncategorized lines."""
    return star_schema.build_dimension(clean_statements(spark, folder), CATEGORY)


def build_dim_merchant(spark: SparkSession, folder: str) -> DataFrame:
    """Build the merchant dimension, with one row per distinct descriptor spelling."""
    return star_schema.build_dimension(clean_statements(spark, folder), MERCHANT)


def assign_surrogate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Map each transaction id of a full load to its source file and position."""
    return star_schema.assign_transaction_ids(
        read_statement_lines(spark, folder).select(*LINE_KEY)
    )


def build_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table: one row per line, numbered in file order, with dimension ids."""
    return star_schema.build_warehouse(read_statement_lines(spark, folder)).fact


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run a full load and return the checksums of the tables it would write."""
    return audit.table_checksums(
        star_schema.build_warehouse(read_statement_lines(spark, folder))
    )


def upsert_dimensions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the staged natural keys into the target's dimensions and return each row's outcome.

    An empty target is initialized from the stored dimensions. Existing ids are preserved.
    """
    warehouse = read_warehouse(spark, folder)
    clean_df = clean_statements(spark, folder)
    store = open_target(spark, target)

    def upsert_dimension(dimension: Dimension) -> DataFrame:
        table = dimension.table
        if table not in store:
            store.replace(table, warehouse[table])
        existing, inserted = loading.merge_dimension_members(store, clean_df, dimension)
        return audit.merge_outcomes(dimension, store.read(table), existing, inserted)

    outcome_dfs = run_concurrently(spark, upsert_dimension, DIMENSIONS)
    store.commit()
    return reduce(DataFrame.unionByName, outcome_dfs)


def append_statements(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Append the staged statements to the target's warehouse and return its fact table.

    An empty target is initialized from the stored warehouse. Existing ids are preserved, and
    previously loaded files are skipped.
    """
    store = tables.open_working_copy(spark, folder, target)
    loading.append_statements(store, read_statement_lines(spark, folder))
    return store.read(FACT)


def append_statement_files(
    spark: SparkSession, landing: Landing | str, target: str, strict: bool = False
) -> DataFrame:
    """Append new files under a landing folder to the target and return its table row counts.

    A file stays quarantined until a readable file with the same name arrives.
    """
    parsed_df = parse_folder(spark, landing, strict=strict)
    store = TableStore(spark, target)
    loading.update_quarantine(store, parsed_df)
    loading.append_statements(store, extraction.statement_lines(parsed_df))
    return audit.table_counts(Warehouse(store.read))


def merge_reissued_statements(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write the staged lines to the target, keeping the latest version of reissued statements."""
    store = open_target(spark, target)
    loading.stage_statements(store, read_statement_lines(spark, folder))
    loading.merge_reissues(store, tables.read_statement_reissues(spark, folder))
    return store.read(loading.STAGED_LINES)


def refresh_category_month_spend(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Merge the staged statements into the target's category-month summary, including past months.

    An empty target is initialized from the stored warehouse's summary. No file is counted twice.
    """
    store = open_target(spark, target)
    summary_table = loading.CATEGORY_MONTH_SUMMARY
    if summary_table not in store:
        store.replace(
            summary_table, category_month_summary(read_warehouse(spark, folder))
        )
        store.commit()
    loading.refresh_summary(store, read_statement_lines(spark, folder))
    return store.read(summary_table)
