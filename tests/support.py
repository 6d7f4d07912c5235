"""Test helpers for building small inputs and comparing results with DuckDB."""

import io
import math
import os
import threading
from collections import Counter
from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from cardmart.schema import FILE_HEADERS, TABLE_COLUMNS, WAREHOUSE_TABLES
from cardmart.session import session_settings
from cardmart.warehouse import Warehouse

HEADER = ";".join(FILE_HEADERS.values())

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,4)": pa.decimal128(18, 4),
}

# Default values for a statement line. The cardholder, card and merchant are fictitious.
_DEFAULT_LINE = {
    "arquivo_origem": "conta_1/Fatura_2030-01-20.csv",
    "recebido_em": datetime(2030, 1, 15),
    "data_compra": "05/01/2030",
    "nome_titular": "ANA LIMA",
    "final_cartao": "0042",
    "nome_categoria": "Mercado",
    "nome_estabelecimento": "LOJA A",
    "parcela_texto": "Única",
    "valor_usd": "0",
    "cotacao": "0",
    "valor_brl": "10.00",
}


def get_sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def force_large_scale_plans(spark: SparkSession, partitions: int = 8):
    """Disable broadcast joins and partition coalescing so small inputs get large-scale plans."""
    return session_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(partitions),
        },
    )


@contextmanager
def losing_shuffle_output(spark: SparkSession, times: int = 12):
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def drop_shuffle_output() -> None:
        for _ in range(times):
            if not stop_event.wait(0.4):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_output)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


@contextmanager
def counting_rows(spark: SparkSession):
    """Yield a counter that is filled on exit with the rows ``read`` and ``shuffled`` in the block.

    ``memory`` is the highest per-task average of peak execution memory of any stage, in bytes.
    """
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().nextJobId()
    metrics = Counter()
    yield metrics
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, range(first_job_id, sc.dagScheduler().nextJobId()))
    for stage_id in {stage_id for job in jobs if job for stage_id in job.stageIds}:
        try:
            attempt = sc.statusStore().lastStageAttempt(stage_id)
        except Py4JJavaError as error:
            # At the stage retention limit, Spark first evicts skipped stages, which did no work.
            if "NoSuchElementException" not in str(error):
                raise
            continue
        metrics.update(
            read=attempt.inputRecords(), shuffled=attempt.shuffleWriteRecords()
        )
        memory_per_task = attempt.peakExecutionMemory() // max(1, attempt.numTasks())
        metrics["memory"] = max(metrics["memory"], memory_per_task)


def make_arrow_table(table: str, records: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in TABLE_COLUMNS[table].items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLE_COLUMNS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def make_line_records(*changes: Mapping) -> list[dict]:
    """Build one default statement line per mapping of field overrides, numbered from 1."""
    return [
        {**_DEFAULT_LINE, "linha_origem": index, **change}
        for index, change in enumerate(changes, 1)
    ]


def make_lines_df(
    spark: SparkSession, *changes: Mapping, table: str = "statement_lines"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, make_line_records(*changes)))


def purchase(number: int, **changes) -> dict:
    """Build a default fact row with the given transaction ID and column overrides."""
    foreign_keys = dict.fromkeys(
        ("id_data", "id_titular", "id_categoria", "id_estabelecimento"), 1
    )
    amounts = {"valor_brl": Decimal(10), "valor_usd": Decimal(0), "cotacao": Decimal(0)}
    return {
        "id_transacao": number,
        **foreign_keys,
        **amounts,
        "num_parcela": 1,
        "total_parcelas": 1,
        **changes,
    }


def make_date_record(id_data: int, day: date | None) -> dict:
    if day is None:
        return {"id_data": id_data}
    return {
        "id_data": id_data,
        "data_completa": day,
        "dia": day.day,
        "mes": day.month,
        "trimestre": (day.month + 2) // 3,
        "ano": day.year,
        "dia_semana": day.strftime("%A"),
    }


def write_landing_files(folder: Path, files: Mapping[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def collect_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls last, ignoring floats so rounding errors cannot affect the order."""
    return sorted(
        rows, key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)]
    )


def collect_warehouse(warehouse: Warehouse) -> dict[str, list[tuple]]:
    return {
        table: sort_rows(collect_rows(warehouse[table])) for table in WAREHOUSE_TABLES
    }


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in TABLE_COLUMNS:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    return connection


def _normalize_type(type_name: str) -> str:
    """Normalize a type name, dropping the width, which differs by engine for sums and counts."""
    name = type_name.lower().partition("(")[0]
    duckdb_to_spark = {"varchar": "string", "timestamp": "timestamp_ntz"}
    return "integer" if "int" in name else duckdb_to_spark.get(name, name)


def _values_match(ours, theirs) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float | Decimal):
        return math.isclose(ours, theirs, rel_tol=1e-12)
    return ours == theirs


def assert_same_as_sql(
    df: DataFrame,
    connection: duckdb.DuckDBPyConnection,
    sql: str,
    ordered: bool = False,
) -> None:
    expected = connection.sql(sql)
    assert df.columns == expected.columns, f"{df.columns} instead of {expected.columns}"
    dtypes = [_normalize_type(dtype) for _, dtype in df.dtypes], [
        _normalize_type(str(dtype)) for dtype in expected.types
    ]
    assert dtypes[0] == dtypes[1], f"{dtypes[0]} instead of {dtypes[1]}"
    actual_rows = collect_rows(df)
    expected_rows = expected.fetchall()
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    if not ordered:
        actual_rows = sort_rows(actual_rows)
        expected_rows = sort_rows(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"
