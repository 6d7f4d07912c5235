"""Test that merge-on-read of an upserted table uses partitions of bounded size."""

from cardmart import TableStore
from cardmart.session import session_settings
from tests.support import get_query_plan, collect_rows


def test_merge_on_read_partition_count_scales_with_table_size(spark, tmp_path):
    partition_counts = []
    for size in (5000, 20_000):
        store = TableStore(spark, str(tmp_path / str(size)))
        for total in (2, 1):
            updates_df = spark.range(0, size, 1, 1).selectExpr(
                "id", f"{total} AS total"
            )
            store.upsert("totals", updates_df, ["id"])
            store.commit()
        with session_settings(
            spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k"}
        ):
            latest_df = store.read("totals")
        assert "Aggregate" not in get_query_plan(latest_df).partition("Exchange")[2]
        assert sorted(collect_rows(latest_df)) == [(key, 1) for key in range(size)]
        partition_counts.append(latest_df.rdd.getNumPartitions())
    assert partition_counts[1] > 2 * partition_counts[0]
