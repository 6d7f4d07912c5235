"""Tests for reading statement files. All statements and corrupt files are synthetic."""

import random

import pytest
from cardmart.plans.extraction import scan_statements
from cardmart.plans.loads import load_warehouse
from cardmart.plans.streams import stream_statement_files
from cardmart.schema import ORIGINS, REJECTED_FILES
from cardmart.sources.store import TableStore
from cardmart.sources.tables import read_statement_files
from tests.support import HEADER, make_arrow_table, write_landing_files, collect_rows

BYTE_ORDER_MARK = chr(0xFEFF)
RECORD = "05/01/2030;ANA LIMA;0042;Mercado;LOJA A;Única;0;0;10.00"


def reference_split_records(text):
    """Parse CSV text character by character; return its records and whether a quote is unclosed."""
    text = text.removeprefix(BYTE_ORDER_MARK)
    records = []
    fields = [""]
    in_quotes = False
    at_field_start = True
    record_start = 0
    pos = 0
    while pos <= len(text):
        lookahead, step = text[pos : pos + 2], 1
        if (
            not lookahead
            or not in_quotes
            and (lookahead[0] == "\n" or lookahead == "\r\n")
        ):
            if text[record_start:pos].strip(" \t"):
                records.append(fields)
            step = 2 if lookahead == "\r\n" else 1
            fields = [""]
            at_field_start = True
            record_start = pos + step
        elif in_quotes and lookahead == '""':
            fields[-1], step = fields[-1] + '"', 2
        elif lookahead[0] == '"' and (in_quotes or at_field_start):
            in_quotes, at_field_start = not in_quotes, False
        elif lookahead[0] == ";" and not in_quotes:
            fields, at_field_start = [*fields, ""], True
        else:
            fields[-1], at_field_start = fields[-1] + lookahead[0], False
        pos += step
    return records, in_quotes


def generate_random_files(count):
    rng = random.Random(count)
    tokens = [
        '"',
        '""',
        '"a;\nb"',
        ';"\n\n"',
        ";",
        "\n",
        "\n",
        "\r\n",
        "\rx",
        " ",
        "\t",
        "é",
        "NA",
    ]
    headers = [
        HEADER + "\n",
        BYTE_ORDER_MARK + HEADER + "\r\n",
        "",
        '\n"Parcela";Canal;Categoria;Parcela;"x\ny"\n',
    ]
    return {
        f"conta_{n % 7}/Fatura_{n}.csv": rng.choice(headers)
        + "".join(rng.choices(tokens, k=rng.randint(1, 25)))
        for n in range(count)
    }


def make_files_df(spark, files):
    records = (
        {"arquivo_origem": path, "conteudo": text} for path, text in files.items()
    )
    return spark.createDataFrame(make_arrow_table("statement_files", records))


def collect_quarantined_texts(rejected_df):
    text_by_path = {}
    for path, _, _, text in sorted(collect_rows(rejected_df)):
        text_by_path[path] = text_by_path.get(path, "") + text
    return text_by_path


@pytest.mark.parametrize(
    "job", [scan_statements, load_warehouse, stream_statement_files]
)
def test_reads_hidden_and_special_folders_and_quarantines_empty_files(
    spark, tmp_path, job
):
    folders = ["a", "_b", ".c", "cartão", "x=1/_y/.z", "d:e[*]", "/".join("f" * 15)]
    files = {f"{folder}/Fatura_1.csv": f"{HEADER}\n{RECORD}" for folder in folders}
    landing = write_landing_files(tmp_path / "_é", {**files, "_b/Fatura_2.csv": ""})
    target = str(tmp_path / "out")
    result_df = job(spark, landing, target)

    store = TableStore(spark, target)
    sources_df = store.read(ORIGINS) if job is load_warehouse else result_df
    assert sorted(row.arquivo_origem for row in sources_df.collect()) == sorted(files)
    assert collect_rows(store.read(REJECTED_FILES)) == [
        ("_b/Fatura_2.csv", "vazio", 0, "")
    ]
