"""Jobs that modify a target's warehouse. An empty target is initialized as a copy of the input."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col

from cardmart import upkeep
from cardmart.schema import FACT, ORIGINS, WAREHOUSE_TABLES, get_id_column
from cardmart.sources.tables import open_target, read_table, open_working_copy


def apply_reissues_to_fact(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Replace the fact rows of reissued statements and return the fact table with row lineage.

    Corrections are read from ``stored_reissues``. All other rows and all ids are preserved.
    """
    store = open_working_copy(spark, folder, target)
    upkeep.apply_reissues(store, read_table(spark, folder, "stored_reissues"))
    return store.read(FACT).join(store.read(ORIGINS), "id_transacao", "left")


def repair_orphan_facts(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Remap orphaned foreign keys to placeholder dimension rows so reports include their spend.

    Returns the full fact table, with the number of keys this run repaired in each row.
    """
    store = open_working_copy(spark, folder, target)
    repairs_df = upkeep.repair_orphans(store).select("id_transacao", "qtd_reparos")
    return (
        store.read(FACT)
        .join(repairs_df, "id_transacao", "left")
        .fillna({"qtd_reparos": 0})
    )


def archive_old_statements(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    archive: str | None = None,
    cutoff: date = date(2023, 9, 1),
) -> DataFrame:
    """Archive statements due before ``cutoff`` and flag each row as active, archived or both."""
    active_store = open_working_copy(spark, folder, target)
    archive_store = open_target(spark, archive)
    upkeep.archive_statements(active_store, archive_store, cutoff)
    stores = {"ativa": active_store, "arquivada": archive_store}
    location_dfs = (
        store.read(table).selectExpr(
            f"'{table}' AS tabela",
            f"{get_id_column(table)} AS id",
            f"'{location}' AS place",
        )
        for location, store in stores.items()
        for table in WAREHOUSE_TABLES
    )
    flags = (bool_or(col("place") == location).alias(location) for location in stores)
    return reduce(DataFrame.union, location_dfs).groupBy("tabela", "id").agg(*flags)
