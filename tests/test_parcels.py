"""Test that small- and large-scale plans assign the same transaction IDs. All data is synthetic."""

import pytest
from cardmart.operators.star_schema import assign_transaction_ids
from tests.support import (
    force_large_scale_plans,
    sort_rows,
    make_lines_df,
    collect_rows,
)


def test_duplicate_and_null_positions_get_same_ids_at_any_scale(spark):
    positions = [("b", 70), ("b", 70), ("a", -3), ("a", None), (None, 1), ("b", 2)]
    overrides = (
        {"arquivo_origem": path, "linha_origem": line} for path, line in positions
    )
    lines_df = make_lines_df(spark, *overrides)
    small_scale_rows = sort_rows(collect_rows(assign_transaction_ids(lines_df)))
    with force_large_scale_plans(spark):
        assert (
            sort_rows(collect_rows(assign_transaction_ids(lines_df)))
            == small_scale_rows
        )
    assert [row[0] for row in small_scale_rows] == [1, 2, 3, 3]
