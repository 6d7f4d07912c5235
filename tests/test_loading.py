"""Tests that loads are idempotent, resumable and order-independent."""

from decimal import Decimal

import pytest

from cardmart import TableStore, loading, read_warehouse, write_warehouse
from cardmart.operators.categories import fill_missing_categories
from cardmart.operators.star_schema import build_warehouse
from cardmart.plans import loads
from cardmart.schema import FACT, ORIGINS, REJECTED_FILES
from cardmart.sources.tables import compute_fingerprint, read_statement_lines
from tests.support import (
    HEADER,
    collect_warehouse,
    write_landing_files,
    make_line_records,
    make_lines_df,
    collect_rows,
    get_sample_folder,
    write_tables,
)


def make_statement(path, *merchants, **shared_fields):
    return [
        {
            "arquivo_origem": path,
            "linha_origem": position,
            "nome_estabelecimento": merchant,
            **shared_fields,
        }
        for position, merchant in enumerate(merchants, 1)
    ]


def fail(*args, **kwargs):
    raise OSError("made-up failure")


def test_reload_failing_before_fact_write_is_atomic_and_resumable(
    spark, tmp_path, monkeypatch
):
    target = str(tmp_path)
    lines_df = make_lines_df(
        spark,
        *make_statement("a", "B", "A"),
        *make_statement("b", "Z", data_compra=None),
    )
    expected = collect_warehouse(build_warehouse(lines_df))
    before_reload = collect_warehouse(
        write_warehouse(
            build_warehouse(lines_df.filter("arquivo_origem = 'b'")), target
        )
    )

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(loading, "assemble_star", fail)
        loading.reload(TableStore(spark, target), lines_df, "night-1")
    assert collect_warehouse(read_warehouse(spark, target)) == before_reload

    # The retry must not rebuild the dimensions.
    monkeypatch.setattr(loading, "build_dimension", fail)
    loading.reload(TableStore(spark, target), lines_df, "night-1")
    assert collect_warehouse(read_warehouse(spark, target)) == expected


def test_reload_rebuilds_dimensions_when_input_changes(spark, tmp_path):
    target = str(tmp_path / "target")
    folder = write_tables(
        tmp_path, statement_lines=make_line_records(*make_statement("a", "OLD"))
    )
    lines_df = read_statement_lines(spark, folder)
    assert compute_fingerprint(lines_df) == compute_fingerprint(
        read_statement_lines(spark, folder)
    )
    loading.prepare_reload(
        TableStore(spark, target), lines_df, compute_fingerprint(lines_df)
    )

    write_tables(
        tmp_path, statement_lines=make_line_records(*make_statement("a", "NEW"))
    )
    assert collect_rows(loads.reload_warehouse(spark, folder, target)) == [
        (1, "NEW", 1, 10, 1)
    ]


def test_append_preserves_ids_and_skips_loaded_files(spark, tmp_path):
    target = str(tmp_path / "target")
    landing = write_landing_files(
        tmp_path / "in", {"b/Fatura_1.csv": f"{HEADER}\n;;;;M;;0;0;1"}
    )
    loads.load_warehouse(spark, landing, target)
    write_landing_files(
        tmp_path / "in", {"a/Fatura_1.csv": f"{HEADER}\n;;;;M;;0;0;2\n;;;;A;;0;0;3"}
    )
    loads.append_statement_files(spark, landing, target)
    first_snapshot = collect_warehouse(read_warehouse(spark, target))
    assert first_snapshot["dim_estabelecimento"] == [(1, "M"), (2, "A")]
    assert [row[:6] for row in first_snapshot[FACT]] == [
        (1, 1, 1, 1, 1, 1),
        (2, 1, 1, 1, 1, 2),
        (3, 1, 1, 1, 2, 3),
    ]

    loads.append_statement_files(spark, landing, target)
    assert collect_warehouse(read_warehouse(spark, target)) == first_snapshot

    loading.append_statements(
        TableStore(spark, target), make_lines_df(spark, *make_statement("c", "A"))
    )
    final_snapshot = collect_warehouse(read_warehouse(spark, target))
    assert [row[0] for row in final_snapshot[FACT]] == [1, 2, 3, 4]
    assert (
        final_snapshot["dim_estabelecimento"] == first_snapshot["dim_estabelecimento"]
    )
    assert len(TableStore(spark, target).folders("dim_estabelecimento")) == 2


def test_warehouse_copy_preserves_lineage_and_quarantine_across_appends(
    spark, tmp_path
):
    valid_csv = f"{HEADER}\n;;;;M;;0;0;1"
    original_path = str(tmp_path / "a")
    copy_path = str(tmp_path / "b")
    landing = write_landing_files(
        tmp_path / "in",
        {"Fatura_1.csv": valid_csv, "Fatura_2.csv": "", "Fatura_3.csv": '"'},
    )
    loads.load_warehouse(spark, landing, original_path)
    loads.write_warehouse(spark, original_path, copy_path)

    def list_source_files(table):
        return sorted(
            row.arquivo_origem
            for row in TableStore(spark, copy_path).read(table).collect()
        )

    corrected_landing = write_landing_files(
        tmp_path / "mended", {"Fatura_1.csv": valid_csv, "Fatura_2.csv": valid_csv}
    )
    loads.append_statement_files(spark, corrected_landing, copy_path)
    assert read_warehouse(spark, copy_path).fact.count() == 2
    assert list_source_files(ORIGINS) == ["Fatura_1.csv", "Fatura_2.csv"]
    assert list_source_files(REJECTED_FILES) == ["Fatura_3.csv"]


def test_repeated_refresh_does_not_double_count(spark, tmp_path):
    target = str(tmp_path / "target")
    first_input = write_tables(
        tmp_path / "1", statement_lines=make_line_records(*make_statement("a", "X"))
    )
    second_input = write_tables(
        tmp_path / "2",
        statement_lines=make_line_records(
            *make_statement("a", "X"), *make_statement("b", "X")
        ),
    )
    # Files already loaded into another table in the target must still count toward the summary.
    loading.stage_statements(
        TableStore(spark, target), read_statement_lines(spark, second_input)
    )
    results = [
        collect_rows(loads.refresh_category_month_spend(spark, folder, target))[0][3:]
        for folder in (first_input, second_input, second_input)
    ]
    ten, twenty = Decimal(10), Decimal(20)
    assert results == [
        (1, ten, None, "inserida"),
        (2, twenty, ten, "atualizada"),
        (2, twenty, twenty, "mantida"),
    ]


@pytest.mark.parametrize("order", [(2, 3, 3), (3, 2)])
def test_reissues_merge_in_any_order_and_rewrite_only_affected_folders(
    spark, tmp_path, order
):
    lines_by_version = {
        2: [
            *make_statement("a", "A2", "A2", "A2", versao=2),
            *make_statement("new", "N2", versao=2),
        ],
        3: make_statement("a", "A3", versao=3) * 2,
    }
    store = TableStore(spark, str(tmp_path))
    loading.stage_statements(store, make_lines_df(spark, *make_statement("c", "C1")))
    (unaffected_folder,) = store.folders(loading.STAGED_LINES)
    loading.stage_statements(
        store,
        make_lines_df(
            spark, *make_statement("a", "A1", "A1"), *make_statement("b", "B1")
        ),
    )
    for version in order:
        loading.merge_reissues(
            store,
            make_lines_df(
                spark, *lines_by_version[version], table="statement_reissues"
            ),
        )
    loading.stage_statements(
        store, make_lines_df(spark, *make_statement("new", "late original"))
    )

    merged_df = store.read(loading.STAGED_LINES).select(
        "arquivo_origem", "versao", "nome_estabelecimento"
    )
    assert sorted(collect_rows(merged_df)) == [
        ("a", 3, "A3"),
        ("b", 1, "B1"),
        ("c", 1, "C1"),
        ("new", 2, "N2"),
    ]
    assert unaffected_folder in store.folders(loading.STAGED_LINES)


def test_upsert_dimensions_is_idempotent(spark, tmp_path):
    first_run, second_run = (
        collect_rows(
            loads.upsert_dimensions(spark, get_sample_folder("sf0.001"), str(tmp_path))
        )
        for _ in range(2)
    )
    assert {row[:-1] for row in first_run} == {row[:-1] for row in second_run}
    assert {row[-1] for row in first_run} == {"nova", "revista", "mantida"}
    assert {row[-1] for row in second_run} == {"revista", "mantida"}


def test_fill_missing_categories_is_idempotent(spark):
    warehouse = read_warehouse(spark, get_sample_folder("sf0.001"))
    first_pass_df = fill_missing_categories(warehouse)
    second_pass_df = fill_missing_categories(
        warehouse.with_fact(first_pass_df.drop("preenchida"))
    )
    assert (
        not first_pass_df.filter("preenchida").isEmpty()
        and second_pass_df.filter("preenchida").isEmpty()
    )
    other_columns_df = warehouse.fact.drop("id_categoria")
    assert (
        first_pass_df.select(*other_columns_df.columns)
        .exceptAll(other_columns_df)
        .isEmpty()
    )
