"""Read and write the warehouse and the staging tables as Parquet."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cardmart.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    LOADED_FILES,
    ORIGINS,
    REJECTED_FILES,
    TABLE_COLUMNS,
    WAREHOUSE_TABLES,
    get_schema_ddl,
)
from cardmart.session import (
    run_concurrently,
    get_hadoop_path,
    create_scratch_folder,
    repartition_small_scan,
)
from cardmart.sources.store import TableStore
from cardmart.warehouse import Warehouse

# Date ids are assigned chronologically, so this sort order lets date filters skip unrelated files.
FACT_ORDER = (DATE.id, "id_transacao")
# Commit metadata key for each table's high-water mark: the highest id it has ever assigned.
HIGHEST_IDS = "highest_ids"

_BOOKKEEPING_TABLES = (LOADED_FILES, REJECTED_FILES, ORIGINS)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read the file or folder ``<folder>/<table>.parquet`` with the table's declared schema."""
    return spark.read.schema(get_schema_ddl(table)).parquet(f"{folder}/{table}.parquet")


def read_statement_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table of landed files: one row per file, with its path and full text."""
    return repartition_small_scan(
        read_table(spark, folder, "statement_files"), "arquivo_origem"
    )


def read_statement_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records extracted from statement files, with their fields still as raw strings."""
    return read_table(spark, folder, "statement_lines")


def read_statement_reissues(spark: SparkSession, folder: str) -> DataFrame:
    """Read the feed of corrected statements, where each version is a full snapshot of a file."""
    return read_table(spark, folder, "statement_reissues")


def read_warehouse(
    spark: SparkSession, folder: str, *, verify: bool = False
) -> Warehouse:
    """Open a load target at its latest commit, or a folder of ``<table>.parquet`` tables.

    With ``verify``, all five tables are opened eagerly, and a missing table or column is an error.
    """
    store = TableStore(spark, folder)

    def open_table(table: str) -> DataFrame:
        if not store.version and not verify:
            return read_table(spark, folder, table)
        df = (
            store.read(table)
            if store.version
            else _read_with_inferred_schema(spark, folder, table)
        )
        missing_columns = [
            name for name in TABLE_COLUMNS[table] if name not in df.columns
        ]
        if missing_columns:
            raise ValueError(
                f"{table} in {folder} lacks the columns {', '.join(missing_columns)}"
            )
        return df.select(*TABLE_COLUMNS[table])

    warehouse = Warehouse(open_table)
    if verify:
        run_concurrently(spark, warehouse.__getitem__, WAREHOUSE_TABLES)
    return warehouse


def _read_with_inferred_schema(
    spark: SparkSession, folder: str, table: str
) -> DataFrame:
    path = f"{folder}/{table}.parquet"
    hadoop_path, file_system = get_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{folder} has no table {table}")
    return spark.read.parquet(path)


def compute_fingerprint(scan_df: DataFrame) -> str:
    """Hash the paths, sizes and modification times of a table's files to detect changes."""
    files_df = scan_df.selectExpr(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    )
    return str(files_df.distinct().selectExpr("bit_xor(xxhash64(*))").first()[0])


def open_target(spark: SparkSession, target: str | None) -> TableStore:
    """Open the table store at ``target``, or in a new scratch folder if no target is given."""
    return TableStore(spark, target or create_scratch_folder(spark, "target"))


def write_warehouse(
    warehouse: Warehouse,
    target: TableStore | str,
    bookkeeping: Mapping[str, DataFrame] | None = None,
    highest_ids: Mapping[str, int] | None = None,
) -> Warehouse:
    """Overwrite the dimensions and then the fact table in one commit; return the stored warehouse.

    The target's previous bookkeeping tables are dropped, and those in ``bookkeeping`` are written
    in the same commit.
    """
    store = (
        TableStore(warehouse.fact.sparkSession, target)
        if isinstance(target, str)
        else target
    )
    dimensions = {
        dimension.table: warehouse[dimension.table] for dimension in DIMENSIONS
    }
    for table in _BOOKKEEPING_TABLES:
        store.forget(table)
    store.replace_all(dimensions)
    store.replace_all({FACT: warehouse.fact, **(bookkeeping or {})}, {FACT: FACT_ORDER})
    store.commit(**{HIGHEST_IDS: dict(highest_ids or {})})
    return Warehouse(store.read)


def copy_warehouse(folder: str, target: TableStore) -> Warehouse:
    """Copy a warehouse with its load history, so that incremental loads can resume in the copy."""
    spark = target.spark
    source = TableStore(spark, folder)
    bookkeeping = {
        table: source.read(table) for table in _BOOKKEEPING_TABLES if table in source
    }
    origins_path, file_system = get_hadoop_path(spark, f"{folder}/{ORIGINS}.parquet")
    if not source.version and file_system.exists(origins_path):
        bookkeeping[ORIGINS] = read_table(spark, folder, ORIGINS)
    warehouse = read_warehouse(spark, folder, verify=True)
    return write_warehouse(
        warehouse, target, bookkeeping, source.notes.get(HIGHEST_IDS)
    )


def open_working_copy(
    spark: SparkSession, folder: str, target: str | None
) -> TableStore:
    """Open ``target``, first copying in the warehouse from ``folder`` if the target has none."""
    store = open_target(spark, target)
    if FACT not in store:
        copy_warehouse(folder, store)
    return store


def register_views(warehouse: Warehouse) -> None:
    """Register the five warehouse tables as temporary views in the current session."""
    for table in WAREHOUSE_TABLES:
        warehouse[table].createOrReplaceTempView(table)
