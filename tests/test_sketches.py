"""Test that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

import pytest

from cardmart.operators.sketches import approx_frequent_merchants
from cardmart.plans import analysis
from cardmart.plans.sql import load_named_sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    force_large_scale_plans,
    connect_duckdb,
    collect_rows,
    get_sample_folder,
    write_tables,
)

KNOWN_PURCHASES_SQL = (
    f"(FROM ({load_named_sql('wide_purchases')}) WHERE has_date AND has_category)"
)


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, tmp_path_factory):
    if request.param == "sample":
        return get_sample_folder("sf0.1")
    tables = generate_edge_case_tables(seed=3) if request.param == "awkward" else {}
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


def test_distinct_counts(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT ['mes', 'categoria', 'total'][1 + grouping(mes) + grouping(nome_categoria)],
                   nome_categoria, ano, mes,
                   count(*), count(DISTINCT id_titular), count(DISTINCT id_estabelecimento)
            FROM {KNOWN_PURCHASES_SQL}
            GROUP BY GROUPING SETS ((nome_categoria, ano, mes), (nome_categoria), ())
            HAVING count(*) > 0"""
    )
    expected = {row[:5]: row[5:] for row in exact.fetchall()}
    estimates = {
        row[:5]: row[5:]
        for row in collect_rows(analysis.approx_distinct_counts(spark, folder))
    }
    assert estimates.keys() == expected.keys()
    for group, counts in expected.items():
        assert estimates[group] == pytest.approx(counts, rel=0.05, abs=2)


def test_quantiles(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT nome_categoria, ano, count(*), list(valor_brl ORDER BY valor_brl)
            FROM {KNOWN_PURCHASES_SQL} GROUP BY ALL"""
    )
    amounts_by_group = {row[:3]: row[3] for row in exact.fetchall()}
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(analysis.approx_ticket_quantiles(spark, folder))
    }
    assert estimates.keys() == amounts_by_group.keys()
    for group, amounts in amounts_by_group.items():
        tolerance = 0.001 * len(amounts) + 1
        for q, estimate in zip((0.5, 0.9, 0.99), estimates[group]):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= q * len(amounts) <= max_rank + tolerance
            )


def test_frequent_merchants(spark, folder):
    exact = connect_duckdb(folder).sql(
        f"""SELECT nome_estabelecimento, count(*) FROM ({load_named_sql('clean_statements')})
            WHERE valor_brl > 0 GROUP BY ALL"""
    )
    counts = dict(exact.fetchall())
    total = sum(counts.values())
    rows = collect_rows(analysis.approx_frequent_merchants(spark, folder))
    assert {row[0] for row in rows} >= {
        name for name in counts if counts[name] >= 0.002 * total
    }
    for name, estimate, total_purchases in rows:
        assert total_purchases == total and counts[name] >= 0.001 * total
        assert abs(estimate - counts[name]) <= 0.0004 * total


def test_finds_frequent_merchants_when_cardinality_exceeds_sketch_capacity(spark):
    name_expr = "CASE WHEN id % 500 = 0 THEN 'ÁGUA' WHEN id % 1250 = 1 THEN 'RARE' ELSE string(id) END"
    clean_df = spark.range(1_000_000).selectExpr(
        f"{name_expr} AS nome_estabelecimento", "1 AS valor_brl"
    )
    with force_large_scale_plans(spark):
        actual = collect_rows(approx_frequent_merchants(clean_df))
    assert actual == [("ÁGUA", pytest.approx(2000, abs=400), 1_000_000)]
