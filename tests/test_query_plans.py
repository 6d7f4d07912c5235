"""Test physical plans for pushdown, join strategy, scan counts, shuffles and codegen size."""

import re

import pytest

from cardmart import TableStore, loading, read_warehouse
from cardmart.operators import trends
from cardmart.plans import analysis, cleaning, dashboards, exploration, loads, reports
from cardmart.session import session_settings
from cardmart.sources.tables import read_statement_lines
from tests.support import (
    force_large_scale_plans,
    counting_rows,
    make_line_records,
    get_query_plan,
    purchase,
    get_sample_folder,
    write_tables,
)

# The JVM does not JIT-compile larger methods, and interpreting them is about ten times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def folder():
    return get_sample_folder("sf0.001")


def test_cleaning_needs_no_shuffle(spark, folder):
    assert "Exchange" not in get_query_plan(cleaning.clean_statements(spark, folder))


def test_report_uses_predicate_pushdown_and_column_pruning(spark, folder):
    plan = get_query_plan(reports.monthly_spend(spark, folder), "formatted")
    assert "GreaterThan(valor_brl,0.00)" in plan
    assert "ReadSchema: struct<id_data:bigint,valor_brl:decimal(18,2)>" in plan


def test_date_filter_is_pushed_down_to_fact_scan(spark, folder):
    plan = get_query_plan(dashboards.spend_measures(spark, folder), "formatted")
    assert re.search(
        r"GreaterThanOrEqual\(id_data,\d+\), LessThanOrEqual\(id_data,\d+\)", plan
    )


def test_large_dimension_is_joined_after_fact_aggregation(spark, folder):
    with force_large_scale_plans(spark):
        plan = get_query_plan(reports.top_merchants(spark, folder))
    assert "Broadcast" not in plan
    assert re.search(
        r"TakeOrderedAndProject.*Join.*HashAggregate\(keys=\[id_estabelecimento",
        plan,
        re.S,
    )


def test_small_dimension_joins_do_not_shuffle_fact(spark, folder):
    for job in (exploration.star_join, exploration.slice_warehouse):
        assert "Exchange hashpartitioning" not in get_query_plan(job(spark, folder))


@pytest.mark.parametrize("job", [reports.overall_kpis, reports.top_categories])
def test_report_with_grand_total_scans_fact_once(spark, folder, job):
    assert (
        len(
            re.findall(
                r"ReadSchema:.*(valor_brl|id_titular)",
                get_query_plan(job(spark, folder)),
            )
        )
        == 1
    )


@pytest.mark.parametrize(
    "job", [dashboards.dashboard_overview, dashboards.dashboard_behavior]
)
def test_dashboard_scans_fact_once(spark, tmp_path, job):
    folder = write_tables(tmp_path, fato_transacao=map(purchase, range(5000)))
    with counting_rows(spark) as row_counts:
        job(spark, folder)
    assert row_counts["read"] // 5000 == 1 and row_counts["shuffled"] < 100


def test_fact_build_with_large_dimensions_scans_input_six_times(spark, tmp_path):
    folder = write_tables(tmp_path, statement_lines=make_line_records(*[{}] * 5000))
    with force_large_scale_plans(spark), counting_rows(spark) as row_counts:
        partition_sizes = loads.build_fact(spark, folder).rdd.glom().map(len).collect()
    # One scan for line numbers, one per dimension and one for the fact. All lines share join keys.
    assert row_counts["read"] // 5000 == 6 and max(partition_sizes) < 1000


def test_amount_filter_does_not_reparse_amounts(spark, folder):
    summary_df = trends.category_month_summary(read_warehouse(spark, folder))
    merged_df = trends.merge_into_summary(
        summary_df, cleaning.clean_statements(spark, folder)
    )
    plan = get_query_plan(merged_df, "formatted")
    assert "regexp_extract" in plan and not re.search(
        "Condition :.*regexp_extract", plan
    )


def test_ranking_applies_window_group_limit_before_shuffle(spark, folder):
    assert re.search(
        r"WindowGroupLimit.*Partial",
        get_query_plan(analysis.top_merchants_per_holder(spark, folder)),
    )


@pytest.mark.parametrize(
    "job",
    [
        cleaning.clean_statements,
        loads.build_fact,
        analysis.reissue_changes,
        dashboards.category_month_matrix,
    ],
    ids=lambda job: job.__name__,
)
def test_generated_methods_fit_jit_size_limit(spark, folder, job):
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_query_plan(job(spark, folder), "codegen")
        )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_resumed_reload_does_not_recount_keys(spark, tmp_path):
    folder = write_tables(
        tmp_path / "in", statement_lines=make_line_records(*[{}] * 5000)
    )
    lines_df = read_statement_lines(spark, folder)
    target = str(tmp_path / "target")
    loading.prepare_reload(TableStore(spark, target), lines_df, "night-1")
    with force_large_scale_plans(spark), counting_rows(spark) as row_counts:
        loading.reload(TableStore(spark, target), lines_df, "night-1")
    # One scan each for the line numbers, the fact, its lineage and the record of loaded files.
    assert (
        row_counts["read"] // 5000 == 4
        and read_warehouse(spark, target).fact.count() == 5000
    )
