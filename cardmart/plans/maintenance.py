"""Jobs that inspect and compact a target's tables. None of them deletes anything."""

from pyspark.sql import DataFrame, SparkSession

from cardmart.sources.store import TableStore


def show_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Return the current rows of a table in a target."""
    return TableStore(spark, folder).read(table)


def list_folders(spark: SparkSession, folder: str) -> DataFrame:
    """List a target's Parquet folders by table; stale folders have a null table name."""
    store = TableStore(spark, folder)
    active_folders = [
        (table, path) for table in store.tables for path in store.folders(table)
    ]
    stale_folders = [(None, path) for path in store.stale_folders()]
    return spark.createDataFrame(
        active_folders + stale_folders, "tabela string, pasta string"
    )


def compact_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Compact a table in a target into a single folder and return its rows."""
    store = TableStore(spark, folder)
    store.compact(table)
    store.commit()
    return store.read(table)
