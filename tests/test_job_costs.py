"""Tests that bound the shuffle volume and per-task data size of jobs. All data is synthetic."""

from datetime import date

import pytest

from cardmart import read_warehouse
from cardmart.operators.star import join_dimension_attributes
from cardmart.plans import analysis, loads, models, upkeep
from cardmart.plans.sql import load_job_sql
from cardmart.session import session_settings
from cardmart.sources.tables import read_statement_lines, open_working_copy
from cardmart.streaming import aggregates
from tests.support import (
    assert_same_as_sql,
    force_large_scale_plans,
    counting_rows,
    make_date_record,
    connect_duckdb,
    make_line_records,
    get_query_plan,
    purchase,
    write_tables,
)

NUM_LINES = 8000


def make_merchant_skewed_lines():
    rare_merchants = [
        {"nome_estabelecimento": f"M{n}", "final_cartao": str(n % 40)}
        for n in range(60)
    ]
    rare_dates = [{"data_compra": f"{day}/01/2029"} for day in range(40)]
    return make_line_records(*rare_merchants, *rare_dates, *[{}] * (NUM_LINES - 100))


@pytest.fixture(autouse=True)
def large_input_paths(spark, monkeypatch):
    monkeypatch.setattr("cardmart.operators.joins._FREQUENT_KEYS", 1)
    with force_large_scale_plans(spark, 2):
        yield


@pytest.fixture
def staged(tmp_path):
    return write_tables(
        tmp_path / "tables", statement_lines=make_merchant_skewed_lines()
    )


def count_shuffles_per_line(spark, job, folder):
    """Check a job against its reference SQL and return shuffled rows per line, rounded down."""
    with counting_rows(spark) as metrics:
        assert_same_as_sql(
            job(spark, folder), connect_duckdb(folder), load_job_sql(job)
        )
    return metrics["shuffled"] // NUM_LINES


def test_build_fact_avoids_full_shuffle_with_hot_keys(spark, staged):
    assert count_shuffles_per_line(spark, loads.build_fact, staged) == 0


def test_build_warehouse_avoids_full_shuffle(spark, staged):
    assert count_shuffles_per_line(spark, loads.build_warehouse, staged) == 0


def test_reload_shuffles_lines_once(spark, staged, tmp_path):
    with counting_rows(spark) as metrics:
        totals = loads.reload_warehouse(
            spark, staged, str(tmp_path / "target")
        ).collect()
    assert (
        sum(row.qtd_linhas for row in totals) == NUM_LINES
        and metrics["shuffled"] // NUM_LINES == 1
    )


def test_append_shuffles_lines_once(spark, staged):
    assert count_shuffles_per_line(spark, loads.append_statements, staged) == 1


@pytest.mark.parametrize("keep_orphans", [False, True])
def test_dimension_join_shuffles_only_rows_with_rare_keys(
    spark, tmp_path, keep_orphans
):
    merchant_names = {n: f"M{n}" for n in range(80)}
    merchant_ids = [n if n < 100 else 1 for n in range(NUM_LINES)]
    folder = write_tables(
        tmp_path,
        dim_estabelecimento=[
            {"id_estabelecimento": n, "nome_estabelecimento": name}
            for n, name in merchant_names.items()
        ],
        fato_transacao=[
            purchase(n, id_estabelecimento=key) for n, key in enumerate(merchant_ids)
        ],
    )
    warehouse = read_warehouse(spark, folder)
    options = {"keep_orphans": keep_orphans, "stored_ids": warehouse.fact}
    with counting_rows(spark) as metrics:
        joined_rows = join_dimension_attributes(
            warehouse, warehouse.fact, ["nome_estabelecimento"], **options
        ).collect()
    expected = [
        (n, merchant_names.get(key))
        for n, key in enumerate(merchant_ids)
        if keep_orphans or key in merchant_names
    ]
    assert (
        sorted((row.id_transacao, row.nome_estabelecimento) for row in joined_rows)
        == expected
    )
    assert metrics["shuffled"] < NUM_LINES / 10


def test_scored_purchases_are_not_reshuffled_for_dimension_join(spark, tmp_path):
    folder = write_tables(tmp_path, fato_transacao=map(purchase, range(NUM_LINES)))
    ranked_df = models.score_unusual_purchases(spark, folder)
    with counting_rows(spark) as metrics:
        assert sorted(row.posicao for row in ranked_df.collect()) == list(
            range(1, NUM_LINES + 1)
        )
    assert metrics["shuffled"] < NUM_LINES / 10


def test_archiving_shuffles_facts_only_for_sorted_write(spark, tmp_path):
    ids = range(-100, NUM_LINES - 100)
    origins = [
        {"id_transacao": n, "arquivo_origem": f"c/Fatura_{2022 + n % 3}-01-01.csv"}
        for n in ids
    ]
    folder = write_tables(
        tmp_path / "in", fato_transacao=map(purchase, ids), fato_origem=origins
    )
    target = open_working_copy(spark, folder, str(tmp_path / "target")).target
    # The ID bitmasks fit under this broadcast threshold, but the raw IDs do not.
    settings = {"spark.sql.autoBroadcastJoinThreshold": "5k"}
    with session_settings(spark, settings), counting_rows(spark) as metrics:
        result_df = upkeep.archive_old_statements(spark, folder, target)
    assert_same_as_sql(
        result_df, connect_duckdb(folder), load_job_sql(upkeep.archive_old_statements)
    )
    assert metrics["shuffled"] // NUM_LINES == 1


def test_duplicate_charges_skips_map_side_aggregation(spark, staged):
    plan = get_query_plan(
        aggregates.duplicate_charges(read_statement_lines(spark, staged)).rows
    )
    assert (
        plan.count("Exchange") == 1 and "Aggregate" not in plan.partition("Exchange")[2]
    )


def test_recurring_charges_partition_count_scales_with_fact_size(spark, tmp_path):
    dates = [make_date_record(month, date(2030, month + 1, 5)) for month in range(4)]
    partition_counts = []
    for size in (NUM_LINES, 4 * NUM_LINES):
        facts = (purchase(n, id_data=n % 4, id_titular=n // 8) for n in range(size))
        folder = write_tables(
            tmp_path / str(size), dim_data=dates, fato_transacao=facts
        )
        with session_settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
        ):
            result_df = analysis.recurring_charges(spark, folder)
        assert_same_as_sql(
            result_df, connect_duckdb(folder), load_job_sql(analysis.recurring_charges)
        )
        partition_counts.append(result_df.rdd.getNumPartitions())
    assert partition_counts[1] > 3 * partition_counts[0]
