"""Tests for join, ordering and graph operators against reference results on skewed data."""

import random
from collections import defaultdict
from fractions import Fraction
from math import ceil

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from cardmart.operators.graph import connected_components
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import (
    assign_surrogate_keys,
    exact_quantiles,
    with_running_totals,
)
from cardmart.operators.star_schema import assign_transaction_ids
from cardmart.session import materialize, materialize_summary
from tests.support import force_large_scale_plans, sort_rows, collect_rows


@pytest.fixture(autouse=True)
def large_input_paths(spark):
    with force_large_scale_plans(spark):
        yield


def generate_skewed_rows(count):
    rng = random.Random(count)
    groups = [None, "a", "b", *(f"g{n}" for n in range(count // 10))]
    return [
        (
            "hot" if n % 3 == 0 else rng.choice(groups),
            n,
            rng.randint(-9, 9),
            rng.choice([None, "x", "y"]),
        )
        for n in rng.sample(range(count), count)
    ]


def make_df(spark, rows):
    return spark.createDataFrame(rows, "grp string, n long, amount long, tag string")


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how, null_safe):
    skewed_df = spark.range(9000).selectExpr(
        "id", "nullif(if(id % 3 = 0, 7, id % 50), 1) AS key"
    )
    lookup_df = spark.range(40).selectExpr(
        "int(nullif(id, 1)) AS key", "id * 2 AS value"
    )
    renamed_df = lookup_df.toDF("other", "value")
    expected_df = skewed_df.join(
        renamed_df, expr("key <=> other" if null_safe else "key = other"), how
    ).drop("other")
    actual_df = lookup(skewed_df, lookup_df, ["key"], how, null_safe=null_safe).select(
        *expected_df.columns
    )
    assert sort_rows(collect_rows(actual_df)) == sort_rows(collect_rows(expected_df))


def test_lookup_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "id", "if(id % 3 = 0, 7, id % 5000) AS key"
    )
    joined_df = lookup(skewed_df, spark.range(5000).selectExpr("id AS key"), ["key"])
    partition_counts_df = joined_df.groupBy(spark_partition_id()).count()
    assert partition_counts_df.select(F.max("count")).first()[0] < 300_000 / 4


def test_surrogate_keys_stay_consecutive_after_task_retries(spark):
    def fail_first_attempts(batches):
        for batch in batches:
            yield batch
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() % 2
            ):
                raise OSError("made-up task failure")

    rows = generate_skewed_rows(2000)
    flaky_df = make_df(spark, rows).mapInArrow(
        fail_first_attempts, make_df(spark, rows).schema
    )
    keyed_df = assign_surrogate_keys(flaky_df, ["grp", desc("n")], "id", after=10)
    expected = sorted(rows, key=lambda row: (row[0] is None, row[0], -row[1]))
    assert sorted(collect_rows(keyed_df)) == [
        (id, *row) for id, row in enumerate(expected, 11)
    ]


def test_transaction_ids_are_consecutive_across_gaps_and_blocks(spark):
    positions = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        63,
        64,
        65,
        127,
        128,
        *range(1000, 1200),
        2**63 - 1,
    ]
    lines = [
        (path, position) for path in ("b", "a", "é", "B") for position in positions
    ]
    keyed_df = assign_transaction_ids(
        spark.createDataFrame(lines, "arquivo_origem string, linha_origem long"), 5
    )
    assert sorted(collect_rows(keyed_df)) == [
        (id, *line) for id, line in enumerate(sorted(lines), 6)
    ]


@pytest.mark.parametrize("group_by", [["grp"], []])
def test_running_totals_carry_across_partitions(spark, group_by):
    rows = generate_skewed_rows(3000)
    expected = []
    state = defaultdict(lambda: (0, 0, None))
    for row in sorted(rows, key=lambda row: row[1]):
        group = row[0] if group_by else None
        rank, total, previous_tag = state[group]
        expected.append((*row, rank + 1, total + row[2], previous_tag))
        state[group] = (rank + 1, total + row[2], row[3])

    actual_df = with_running_totals(
        make_df(spark, rows),
        group_by,
        ["n"],
        {"rank": "1", "total": "amount"},
        {"before": "tag"},
    )
    assert sort_rows(collect_rows(actual_df)) == sort_rows(expected)


def test_quantiles_are_exact(spark):
    rows = [row for row in generate_skewed_rows(3000) if row[0]]
    quantiles = {"low": Fraction(1, 4), "middle": Fraction(1, 2), "top": Fraction(1)}
    amounts_by_group = defaultdict(list)
    for group, _, amount, _ in rows:
        amounts_by_group[group].append(amount)
    assert set(
        collect_rows(
            exact_quantiles(make_df(spark, rows), ["grp"], "amount", quantiles)
        )
    ) == {
        (
            group,
            *(sorted(values)[ceil(q * len(values)) - 1] for q in quantiles.values()),
        )
        for group, values in amounts_by_group.items()
    }


def test_connected_components_of_chain_star_and_small_graphs(spark):
    chain, star = range(300), range(1000, 1400)
    edges = [
        *((n, n + 1) for n in chain[:-1]),
        *((n, 1200) for n in star),
        (-1, -2),
        (-2, -1),
        (9999, 9999),
    ]
    nodes_by_component = defaultdict(set)
    for node, component in collect_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long"))
    ):
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-1, -2},
        set(chain),
        set(star),
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_small_summary_is_not_written_as_one_file_per_partition(spark):
    parallelism = spark.sparkContext.defaultParallelism
    numbers_df = materialize(spark.range(2000), "numbers")
    with force_large_scale_plans(spark, 4 * parallelism):
        summary_df = materialize_summary(
            numbers_df.groupBy(col("id") % 1000).count(), "counts"
        )
    assert len(summary_df.inputFiles()) <= parallelism
    assert sorted(collect_rows(summary_df)) == [(n, 2) for n in range(1000)]
