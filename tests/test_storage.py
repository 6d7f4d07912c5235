"""Test the table store, warehouse persistence, publishing, scratch space and session settings."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import input_file_name

from cardmart import TableStore, read_warehouse, session, write_warehouse
from cardmart.plans import dashboards, maintenance, reports
from cardmart.schema import FACT
from tests.awkward import generate_edge_case_tables
from tests.support import (
    make_arrow_table,
    force_large_scale_plans,
    collect_warehouse,
    sort_rows,
    collect_rows,
    get_sample_folder,
    write_tables,
)


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("tables"), **generate_edge_case_tables(seed=2)
    )


def test_changes_become_visible_atomically_on_commit(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    writer.replace_all({"a": spark.range(1), "b": spark.range(1)})
    writer.commit(step=1)
    writer.replace("a", spark.range(2))
    writer.append("b", spark.range(2))

    old_snapshot = TableStore(spark, str(tmp_path))
    assert old_snapshot.stale_folders() == []
    (tmp_path / "a" / "not ours").mkdir()
    writer.commit(step=2)
    new_snapshot = TableStore(spark, str(tmp_path))
    assert (
        old_snapshot.read("a").count(),
        old_snapshot.read("b").count(),
        old_snapshot.notes,
    ) == (1, 1, {"step": 1})
    assert (
        new_snapshot.read("a").count(),
        new_snapshot.read("b").count(),
        new_snapshot.notes,
    ) == (2, 3, {"step": 2})
    assert new_snapshot.stale_folders() == old_snapshot.folders("a")


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(RuntimeError, match="another job"):
        second_writer.commit()


def test_append_rejects_schema_mismatch(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.append("a", spark.range(1))
    with pytest.raises(ValueError, match="has the columns"):
        store.append("a", spark.range(1).selectExpr("string(id) AS id"))


def test_upserts_keep_latest_row_after_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("cardmart.sources.store.FOLDERS_PER_MERGE", 2)
    store = TableStore(spark, str(tmp_path))
    expected = {}
    for step in range(6):
        updates_df = spark.range(step, step + 2).selectExpr(
            "nullif(id % 4, 0) AS key", f"nullif({step}, 4) AS value"
        )
        store.upsert("a", updates_df, ["key"])
        store.commit()
        expected.update(collect_rows(updates_df))
        assert sorted(collect_rows(store.read("a")), key=str) == sorted(
            expected.items(), key=str
        )
        assert len(store.folders("a")) <= 3
    assert (
        dict(collect_rows(maintenance.compact_table(spark, str(tmp_path), "a")))
        == expected
    )
    assert (
        maintenance.list_folders(spark, str(tmp_path)).filter("tabela = 'a'").count()
        == 1
    )


def test_appends_compact_folders_and_rarely_rewrite_old_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardmart.sources.store.FOLDERS_PER_MERGE", 3)
    folder_counts, oldest_folders = [], set()
    for step in range(14):
        store = TableStore(spark, str(tmp_path))
        assert store.version == step
        store.append("a", spark.range(step, step + 1, 1, 1))
        store.commit()
        folder_counts.append(len(store.folders("a")))
        oldest_folders.add(store.folders("a")[0])
    assert (
        folder_counts == [1, 2, 3, 2, 3, 4, 3, 4, 5, 2, 3, 4, 3, 4]
        and len(oldest_folders) == 3
    )
    assert sorted(collect_rows(store.read("a"))) == [(step,) for step in range(14)]


def test_write_warehouse_is_idempotent(spark, awkward, tmp_path):
    original = read_warehouse(spark, awkward)
    for _ in range(2):
        write_warehouse(original, str(tmp_path))
    assert collect_warehouse(
        read_warehouse(spark, str(tmp_path), verify=True)
    ) == collect_warehouse(original)


def test_read_warehouse_raises_on_missing_table_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table dim_data"):
        read_warehouse(spark, str(tmp_path), verify=True)
    write_tables(tmp_path)
    pq.write_table(
        make_arrow_table(FACT, []).drop_columns("cotacao"), tmp_path / f"{FACT}.parquet"
    )
    with pytest.raises(ValueError, match="lacks the columns cotacao"):
        read_warehouse(spark, str(tmp_path), verify=True)


def test_published_reports_preserve_sort_order_across_part_files(
    spark, awkward, tmp_path
):
    with session.session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reports.publish_reports(spark, awkward, str(tmp_path))
    for report in (reports.spend_by_holder_month, reports.foreign_transactions):
        (folder,) = TableStore(spark, str(tmp_path)).folders(report.__name__)
        part_files = sorted(Path(folder).glob("*.parquet"))
        stored_rows = [
            tuple(row.values())
            for file in part_files
            for row in pq.read_table(file).to_pylist()
        ]
        assert len(part_files) > 1 and stored_rows == collect_rows(
            report(spark, awkward)
        )


def test_republishing_updates_view_and_manifest_under_stable_names(
    spark, awkward, tmp_path
):
    target = tmp_path / "BI data"
    for folder in (awkward, get_sample_folder("sf0.001")):
        expected = sort_rows(
            collect_rows(dashboards.calendar_drilldown(spark, folder, str(target)))
        )
        view_df = spark.newSession().table("cardmart_bi_data.resumo_calendario")
        assert sort_rows(collect_rows(view_df)) == expected

        files = (
            (target / "_manifests/resumo_calendario/manifest").read_text().split("\n")
        )
        manifest_rows = (
            tuple(row.values())
            for file in files
            for row in pq.read_table(file).to_pylist()
        )
        assert sort_rows(manifest_rows) == expected


def test_fact_files_are_range_partitioned_by_date_key(spark, awkward, tmp_path):
    with force_large_scale_plans(spark, 4):
        fact_df = write_warehouse(read_warehouse(spark, awkward), str(tmp_path)).fact
    date_ranges_df = fact_df.groupBy(input_file_name()).agg(
        F.min("id_data"), F.max("id_data")
    )
    bounds = [
        bound for row in sorted(collect_rows(date_ranges_df)) for bound in row[1:]
    ]
    assert len(bounds) == 8 and bounds == sorted(bounds)


def test_scratch_tables_are_written_to_shared_folder(spark):
    (part_file,) = session.materialize(spark.range(3).coalesce(1), "test").inputFiles()
    assert session.get_shared_folder(spark).removeprefix("file:") in part_file


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    def create_folder(label):
        return Path(session.create_scratch_folder(spark, label).removeprefix("file:"))

    existing_folder = create_folder("before")
    with session.scratch_scope():
        scoped_folders = [
            create_folder("inside"),
            *session.run_concurrently(spark, create_folder, ["thread"]),
        ]
        assert all(folder.exists() for folder in scoped_folders)
    assert existing_folder.exists() and create_folder("after").exists()
    assert not any(folder.exists() for folder in scoped_folders)


def test_default_settings_apply_to_unset_keys_and_are_reverted(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.openCostInBytes"
    with session.default_settings(spark, {configured_key: "99", unset_key: "1k"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "1k",
        )
    assert spark.conf.get(unset_key, None) is None
