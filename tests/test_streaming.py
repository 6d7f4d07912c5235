"""Test that streaming output is independent of micro-batch boundaries and crash recovery."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from cardmart import TableStore, read_warehouse
from cardmart.plans import loads, streams
from cardmart.schema import FACT, ORIGINS, REJECTED_FILES
from cardmart.sources.tables import open_working_copy
from cardmart.streaming import aggregates
from cardmart.streaming.runner import read_inbox_stream
from tests.support import (
    HEADER,
    make_arrow_table,
    collect_warehouse,
    counting_rows,
    sort_rows,
    write_landing_files,
    make_line_records,
    make_lines_df,
    collect_rows,
    write_tables,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run(spark, inbox, target):
    return lambda job: sort_rows(collect_rows(job(spark, str(inbox), target)))


@pytest.fixture
def crash(run, monkeypatch):
    """Return a runner that fails a job's micro-batch just before or after the table commit.

    In both cases, the checkpoint does not record the batch as complete.
    """

    def run_with_failure(job, committed):
        original_commit = TableStore.commit

        def failing_commit(store, **notes):
            if committed:
                original_commit(store, **notes)
            raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(TableStore, "commit", failing_commit)
            run(job)

    return run_with_failure


def write_to_inbox(inbox, *overrides, table="statement_lines"):
    file_name = f"{len(list(inbox.iterdir()))}.parquet"
    pq.write_table(
        make_arrow_table(table, make_line_records(*overrides)), inbox / file_name
    )


@pytest.mark.parametrize("committed", [False, True])
def test_files_are_appended_exactly_once_after_crash(
    spark, inbox, target, run, crash, committed
):
    # These files, including the truncated one, are synthetic test data.
    write_landing_files(
        inbox, {"a/Fatura_1.csv": f"{HEADER}\n;;;;;;;;1\n;;;;;;;;1", "a/Aviso.txt": "x"}
    )
    assert len(run(streams.stream_statement_files)) == 2
    write_landing_files(
        inbox,
        {"b/Fatura_1.csv": f"{HEADER}\n;;;;;;;;2", "b/Fatura_2.csv": f'{HEADER}\n"cut'},
    )
    crash(streams.stream_statement_files, committed)

    positions = [row[:2] for row in run(streams.stream_statement_files)]
    assert positions == [
        ("a/Fatura_1.csv", 1),
        ("a/Fatura_1.csv", 2),
        ("b/Fatura_1.csv", 1),
    ]
    rejected_df = (
        TableStore(spark, target).read(REJECTED_FILES).drop("parte", "conteudo")
    )
    assert collect_rows(rejected_df) == [("b/Fatura_2.csv", "aspas_abertas")]


def test_incremental_load_preserves_surrogate_keys(spark, inbox, target, run, crash):
    write_to_inbox(inbox, {"nome_estabelecimento": "M", "data_compra": None})
    run(streams.stream_warehouse_load)
    write_to_inbox(
        inbox,
        {"linha_origem": 2, "nome_estabelecimento": "A", "data_compra": "?"},
        {"linha_origem": 3, "nome_estabelecimento": " M "},
    )
    crash(streams.stream_warehouse_load, committed=True)
    run(streams.stream_warehouse_load)

    tables = collect_warehouse(read_warehouse(spark, target, verify=True))
    assert tables["dim_estabelecimento"] == [(1, "M"), (2, "A")]
    assert [row[:2] for row in tables["dim_data"]] == [(1, None), (2, date(2030, 1, 5))]
    assert [row[:5] for row in tables[FACT]] == [
        (1, 1, 1, 1, 1),
        (2, 1, 1, 1, 2),
        (3, 2, 1, 1, 1),
    ]


def test_backfill_stream_and_append_load_each_file_once(
    spark, tmp_path, inbox, target, run
):
    landing_folder = write_landing_files(
        tmp_path / "in", {"Fatura_1.csv": f"{HEADER}\nx"}
    )
    loads.load_warehouse(spark, landing_folder, target)
    write_to_inbox(inbox, {"arquivo_origem": "Fatura_2.csv"})
    assert len(run(streams.stream_warehouse_load)) == 2

    write_landing_files(
        tmp_path / "in", {f"Fatura_{n}.csv": f"{HEADER}\nx" for n in (2, 3)}
    )
    loads.append_statement_files(spark, landing_folder, target)
    origins = sorted(collect_rows(TableStore(spark, target).read(ORIGINS)))
    assert origins == [(n, f"Fatura_{n}.csv", 1, 1) for n in (1, 2, 3)]


def test_batch_shuffle_size_is_independent_of_warehouse_size(spark, tmp_path, inbox):
    write_to_inbox(
        inbox, {"nome_estabelecimento": "M1"}, {"nome_estabelecimento": "NEW"}
    )
    shuffled_counts = []
    for size in (10, 20_000):
        merchants = [
            {"id_estabelecimento": n, "nome_estabelecimento": f"M{n}"}
            for n in range(size)
        ]
        folder = write_tables(tmp_path / str(size), dim_estabelecimento=merchants)
        target = open_working_copy(
            spark, folder, str(tmp_path / f"target{size}")
        ).target
        with counting_rows(spark) as row_counts:
            streams.stream_warehouse_load(spark, str(inbox), target)
        shuffled_counts.append(row_counts["shuffled"])
    assert 0 < shuffled_counts[1] == shuffled_counts[0] < 100


def test_reissue_upsert_skips_data_from_other_months(spark, inbox, target):
    def make_statements(month, count):
        paths = (f"conta_{n}/Fatura_2030-{month}-10.csv" for n in range(count))
        return ({"arquivo_origem": path, "versao": 2} for path in paths)

    write_to_inbox(inbox, *make_statements("01", 3000), table="statement_reissues")
    streams.stream_reissue_upsert(spark, str(inbox), target)
    write_to_inbox(inbox, *make_statements("02", 2), table="statement_reissues")
    with counting_rows(spark) as row_counts:
        totals_df = streams.stream_reissue_upsert(spark, str(inbox), target)
    assert (
        totals_df.count() == 3002
        and 0 < row_counts["read"] < 100
        and row_counts["shuffled"] < 100
    )


def test_running_stream_picks_up_new_files(spark, inbox, target):
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            streams.stream_statement_files, spark, str(inbox), target, "1 second"
        )

        def wait_for(condition):
            deadline = time.monotonic() + 120
            while not condition() and not future.done() and time.monotonic() < deadline:
                time.sleep(0.1)

        wait_for(lambda: spark.streams.active)
        write_landing_files(inbox, {"_new/part": f"{HEADER}\nx"})
        (inbox / "_new/part").rename(inbox / "_new/Fatura_1.csv")
        wait_for(lambda: TableStore(spark, target).version)
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        assert future.result().count() == 1


def test_late_data_updates_past_months(inbox, run, crash):
    old_purchase = {"data_compra": "01/06/2020"}
    write_to_inbox(
        inbox,
        old_purchase,
        {"valor_brl": "0"},
        {"data_compra": None, "valor_brl": "-3"},
    )
    run(streams.stream_holder_month_spend)
    write_to_inbox(
        inbox,
        {**old_purchase, "valor_brl": "5"},
        {"data_compra": None, "valor_brl": "-4"},
    )
    crash(streams.stream_holder_month_spend, committed=True)
    assert run(streams.stream_holder_month_spend) == [
        ("ANA LIMA", 2020, 6, 2, 15, 7.5, None),
        ("ANA LIMA", None, None, None, None, None, -7),
    ]


def test_ranking_includes_sales_made_before_merchant_entered_top_n(
    spark, inbox, target
):
    for sales in ({"A": "9", "B": "8", "C": "5"}, {"D": "1"}, {"C": "4"}):
        write_to_inbox(
            inbox,
            *(
                {"nome_estabelecimento": name, "valor_brl": amount}
                for name, amount in sales.items()
            ),
        )
    lines_df = read_inbox_stream(spark, str(inbox), files_per_batch=1)
    aggregates.top_merchants(lines_df, n=2).start(target).awaitTermination()

    store = TableStore(spark, target)
    assert store.notes["last_batch"] == 2
    assert sorted(collect_rows(store.read(aggregates.TOP_MERCHANTS))) == [
        (2030, 1, 1, "A", 1, 9),
        (2030, 1, 2, "C", 2, 9),
    ]


def test_reissue_upsert_ignores_duplicates_and_stale_versions(inbox, run, crash):
    def make_line(version, line_number):
        return {
            "arquivo_origem": "a",
            "versao": version,
            "linha_origem": line_number,
            "valor_brl": str(version),
        }

    write_to_inbox(inbox, make_line(3, 1), make_line(3, 1), table="statement_reissues")
    assert run(streams.stream_reissue_upsert) == [("a", 3, 1, 1, 3)]
    write_to_inbox(inbox, make_line(3, 1), make_line(3, 2), table="statement_reissues")
    crash(streams.stream_reissue_upsert, committed=False)
    write_to_inbox(inbox, make_line(2, 1), table="statement_reissues")
    assert run(streams.stream_reissue_upsert) == [("a", 3, 2, 2, 6)]


def test_duplicate_charge_across_statements_triggers_alert(inbox, run):
    def make_charge(path):
        return {"arquivo_origem": path, "parcela_texto": None}

    write_to_inbox(inbox, make_charge("a/2"), make_charge("b/2"))
    assert run(streams.stream_duplicate_charges) == []
    write_to_inbox(inbox, make_charge("a/1"))
    alerts = run(streams.stream_duplicate_charges)
    assert [(row[0], *row[-3:]) for row in alerts] == [("a", 2, "a/1", "a/2")]


def test_ingest_monitor_groups_out_of_order_rows_by_received_date(inbox, run):
    next_day = {"recebido_em": datetime(2030, 1, 21, 0, 1)}
    write_to_inbox(
        inbox,
        next_day,
        {"recebido_em": datetime(2030, 1, 20, 23, 59), "nome_categoria": "-"},
    )
    run(streams.stream_ingest_monitor)
    write_to_inbox(
        inbox,
        {
            **next_day,
            "arquivo_origem": "x",
            "data_compra": "",
            "parcela_texto": "?",
            "valor_brl": "?",
        },
    )
    assert run(streams.stream_ingest_monitor) == [
        (date(2030, 1, 20), 1, 0, 0, 1, 0, 0),
        (date(2030, 1, 21), 2, 1, 1, 0, 1, 1),
    ]


def test_file_with_old_modification_time_is_not_skipped(inbox, run):
    write_landing_files(inbox, {"Fatura_2.csv": f"{HEADER}\nx"})
    run(streams.stream_statement_files)
    write_landing_files(inbox, {"Fatura_1.csv": f"{HEADER}\nx"})
    os.utime(inbox / "Fatura_1.csv", (1e9, 1e9))
    assert len(run(streams.stream_statement_files)) == 2


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_statement_files,
        streams.stream_warehouse_load,
        streams.stream_top_merchants,
    ],
)
def test_stream_without_input_produces_empty_tables(run, job):
    assert run(job) == []


def test_ranking_shuffles_only_top_n_candidates(spark, target):
    ranking = aggregates.top_merchants(make_lines_df(spark, {}), n=2)
    store = TableStore(spark, target)

    def make_totals_df(start, end):
        measure_exprs = [
            "id AS qtd_visitas",
            f"CAST(id + {end} AS decimal(28,2)) AS total_gasto",
        ]
        key_exprs = [
            "2030 AS ano",
            "1 AS mes",
            "concat('M', id) AS nome_estabelecimento",
        ]
        return spark.range(start, end, 1, 4).selectExpr(*key_exprs, *measure_exprs)

    ranking.write(store, make_totals_df(9000, 9001).union(make_totals_df(5, 6)))
    with counting_rows(spark) as row_counts:
        ranking.write(store, make_totals_df(0, 3000))
    top_merchants_df = store.read(ranking.table).select(
        "posicao", "nome_estabelecimento", "total_gasto"
    )
    assert sorted(collect_rows(top_merchants_df)) == [
        (1, "M9000", 18001),
        (2, "M2999", 5999),
    ]
    assert row_counts["shuffled"] < 100
