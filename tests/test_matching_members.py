"""Tests for matching incoming natural keys to an existing dimension. All data is synthetic."""

from cardmart.operators.star_schema import match_dimension_keys
from cardmart.schema import MERCHANT
from tests.support import force_large_scale_plans, counting_rows, collect_rows


def test_large_key_set_is_matched_to_dimension_in_one_shuffle_join(spark):
    name_expr = "concat('M', id) AS nome_estabelecimento"
    cleaned_df = spark.range(1, 3001).selectExpr(name_expr)
    dimension_df = spark.range(3000).selectExpr("id AS id_estabelecimento", name_expr)
    with force_large_scale_plans(spark), counting_rows(spark) as metrics:
        matched_df, new_df = match_dimension_keys(
            cleaned_df, MERCHANT, dimension_df, after=5000
        )
    assert sorted(collect_rows(matched_df)) == [(n, f"M{n}", 1) for n in range(1, 3000)]
    assert collect_rows(new_df) == [(5001, "M3000", 1)]
    # One shuffle to count the keys, then one for each side of the join.
    assert metrics["shuffled"] // 3000 == 3
