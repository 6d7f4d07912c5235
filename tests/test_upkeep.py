"""Test that reissue and archiving jobs are correct and idempotent. All data is synthetic."""

from datetime import date

import pytest

from cardmart import TableStore, loading, read_warehouse, upkeep
from cardmart.plans import upkeep as jobs
from cardmart.schema import FACT, ORIGINS
from tests.support import (
    collect_warehouse,
    make_date_record,
    make_line_records,
    make_lines_df,
    purchase,
    collect_rows,
    write_tables,
)

OLD = "c/Fatura_2023-08-31.csv"
NEW = "c/Fatura_2023-09-01.csv"


@pytest.fixture
def folder(tmp_path):
    def make_reissue_records(path, version, merchant):
        return make_line_records(
            *[
                {
                    "arquivo_origem": path,
                    "versao": version,
                    "nome_estabelecimento": merchant,
                }
            ]
            * 2
        )

    origins = [(9, OLD, 1, 1), (1, OLD, 2, 1), (2, NEW, 1, 3), (20, "lost", 1, 1)]
    return write_tables(
        tmp_path / "tables",
        dim_data=[make_date_record(1, date(2030, 1, 5))],
        dim_titular=[
            {"id_titular": 1, "nome_titular": "ANA LIMA", "final_cartao": "0042"}
        ],
        dim_categoria=[
            {"id_categoria": n, "nome_categoria": name}
            for n, name in enumerate(
                ["Mercado", "Não categorizado", "Não categorizado"], 1
            )
        ],
        dim_estabelecimento=[
            {"id_estabelecimento": n, "nome_estabelecimento": name}
            for n, name in enumerate(["SHARED", "UNUSED", "ONLY OLD"], 1)
        ],
        fato_transacao=[
            purchase(9, id_estabelecimento=3),
            purchase(1),
            purchase(2),
            purchase(3, id_data=2, id_categoria=77),
        ],
        fato_origem=[
            dict(
                zip(
                    ("id_transacao", "arquivo_origem", "linha_origem", "versao"), origin
                )
            )
            for origin in origins
        ],
        stored_reissues=[
            *make_reissue_records(OLD, 3, "FRESH") * 2,
            *make_reissue_records(OLD, 2, "SUPERSEDED"),
            *make_reissue_records(NEW, 3, "NO NEWER"),
        ],
    )


def test_reissue_replaces_statement_only_if_version_is_newer(spark, folder, tmp_path):
    target = str(tmp_path / "live")
    columns = ["id_estabelecimento", "arquivo_origem", "versao"]
    for _ in range(2):
        fact_df = jobs.apply_reissues_to_fact(spark, folder, target)
        assert sorted(collect_rows(fact_df.select("id_transacao", *columns))) == [
            (2, 1, NEW, 3),
            (3, 1, None, None),
            (21, 4, OLD, 3),
            (22, 4, OLD, 3),
        ]
        assert TableStore(spark, target).version == 2
    assert collect_warehouse(read_warehouse(spark, target))["dim_estabelecimento"][
        2:
    ] == [
        (3, "ONLY OLD"),
        (4, "FRESH"),
    ]


def test_interrupted_archiving_resumes_without_data_loss_or_id_reuse(
    spark, folder, tmp_path, monkeypatch
):
    live_path = str(tmp_path / "live")
    archive_path = str(tmp_path / "archive")

    def failing_remove(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(upkeep, "_remove", failing_remove)
        jobs.archive_old_statements(spark, folder, live_path, archive_path)
    assert [
        read_warehouse(spark, path).fact.count() for path in (live_path, archive_path)
    ] == [4, 2]

    locations_df = jobs.archive_old_statements(spark, folder, live_path, archive_path)
    assert sorted(
        collect_rows(
            locations_df.filter(f"tabela IN ('{FACT}', 'dim_estabelecimento')")
        )
    ) == [
        ("dim_estabelecimento", 1, True, True),
        ("dim_estabelecimento", 2, True, False),
        ("dim_estabelecimento", 3, False, True),
        (FACT, 1, False, True),
        (FACT, 2, True, False),
        (FACT, 3, True, False),
        (FACT, 9, False, True),
    ]

    def read_ids(path, table):
        return sorted(row[0] for row in TableStore(spark, path).read(table).collect())

    assert read_ids(archive_path, FACT) == read_ids(archive_path, ORIGINS) == [
        1,
        9,
    ] and read_ids(live_path, ORIGINS) == [2, 20]
    loading.append_statements(TableStore(spark, live_path), make_lines_df(spark, {}))
    assert read_ids(live_path, FACT) == [2, 3, 10] and read_ids(
        live_path, "dim_estabelecimento"
    ) == [1, 2, 4]
