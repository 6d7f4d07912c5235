"""Tests for the cleaning rules. All malformed values are synthetic."""

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from cardmart.functions.money import rounded_ratio
from cardmart.functions.paths import extract_account, extract_due_date
from cardmart.operators.cleaning import clean_statements, dirty_values
from cardmart.session import session_settings
from tests.support import make_lines_df, collect_rows

NO_BREAK_SPACE, IDEOGRAPHIC_SPACE, ZERO_WIDTH_SPACE, ARABIC_ONE = map(
    chr, (0xA0, 0x3000, 0x200B, 0x661)
)


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def cleaned(request, spark):
    """Yield a function that maps each raw value of a field to the requested cleaned columns."""

    def clean_field(field, raw_values, *columns):
        cleaned_df = clean_statements(
            make_lines_df(spark, *({field: raw} for raw in raw_values))
        )
        rows = collect_rows(
            cleaned_df.orderBy("linha_origem").select(*columns or [field])
        )
        return {
            raw: row if len(row) > 1 else row[0]
            for raw, row in zip(raw_values, rows, strict=True)
        }

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield clean_field


def test_parses_dates(cleaned):
    invalid_values = [
        "31/02/2025",
        "29/02/2023",
        "01/02/25",
        "2025-02-01",
        "01/02/2025 x",
        " 01/02/2025",
        "01/02/2025\n",
        "001/02/2025",
        "01/13/2025",
        "00/01/2025",
        "01/01/0000",
        f"{ARABIC_ONE}/02/2025",
        "",
        None,
    ]
    expected = {
        "01/02/2025": (date(2025, 2, 1), 1, 2, 1, 2025, "Saturday"),
        "1/2/2025": (date(2025, 2, 1), 1, 2, 1, 2025, "Saturday"),
        "29/02/2024": (date(2024, 2, 29), 29, 2, 1, 2024, "Thursday"),
        "31/12/9999": (date(9999, 12, 31), 31, 12, 4, 9999, "Friday"),
        **dict.fromkeys(invalid_values, (None,) * 6),
    }
    columns = ("data_completa", "dia", "mes", "trimestre", "ano", "dia_semana")
    assert cleaned("data_compra", expected, *columns) == expected


def test_parses_amounts(cleaned):
    invalid_values = [
        "1.234,56",
        "R$ 5",
        "NaN",
        "inf",
        "-",
        ".",
        "1e",
        "5d",
        "0x10",
        "1_0",
        "1 0",
        ARABIC_ONE,
        "1e16",
        "9999999999999999.995",
        "1e99999999999",
        "",
        None,
    ]
    expected = {
        "12,50": "12.50",
        f" 12.5{NO_BREAK_SPACE}": "12.50",
        "-7,10": "-7.10",
        "+.5": "0.50",
        "5.": "5",
        "1e3": "1000",
        "1234E-2": "12.34",
        "1,234": "1.23",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "0.004" + "9" * 60: "0",
        "1e-99999999999": "0",
        "9999999999999999.99": "9999999999999999.99",
        **dict.fromkeys(invalid_values, "0"),
    }
    assert cleaned("valor_brl", expected) == {
        raw: Decimal(v) for raw, v in expected.items()
    }
    assert cleaned("cotacao", ["5,12345"]) == {"5,12345": Decimal("5.1235")}


def test_random_amounts_match_decimal_arithmetic(cleaned):
    def reference_parse_amount(text):
        text = text.strip().replace(",", ".")
        if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text):
            return 0
        if Decimal(text).copy_abs() >= Decimal("9999999999999999.995"):
            return 0
        return Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)

    rng = random.Random(0)
    raw_values = list(
        {
            "".join(rng.choices("0014599.,-+e ", k=rng.randint(1, 8)))
            for _ in range(3000)
        }
    )
    assert cleaned("valor_brl", raw_values) == {
        raw: reference_parse_amount(raw) for raw in raw_values
    }


def test_trims_names_and_fills_placeholders(cleaned):
    padded = f"\t{NO_BREAK_SPACE}Água  b{IDEOGRAPHIC_SPACE}\r\n"
    raw_values = [
        None,
        "-",
        " - ",
        " ",
        "",
        "A - B",
        padded,
        f"a{NO_BREAK_SPACE}",
        f"à{ZERO_WIDTH_SPACE}",
    ]
    trimmed_names = ["A - B", "Água  b", "a", f"à{ZERO_WIDTH_SPACE}"]
    expected = {
        "nome_categoria": ["Não categorizado"] * 5,
        "nome_estabelecimento": ["Não informado"] * 3 + ["", ""],
        "nome_titular": ["Desconhecido", "-", "-", "", ""],
        "final_cartao": ["", "-", "-", "", ""],
    }
    for field, placeholders in expected.items():
        assert list(cleaned(field, raw_values).values()) == placeholders + trimmed_names
    assert cleaned("final_cartao", [" 0042 "]) == {" 0042 ": "0042"}


def test_parses_installments(cleaned):
    invalid_values = [
        "1/2/3",
        "1/",
        "x/y",
        "5",
        "1.0/2",
        "1/99999999999",
        "99999999999/1",
        "únicas",
        None,
    ]
    expected = {
        **dict.fromkeys(["Única", "ÚNICA", "única", " Unica\t", " ", ""], (1, 1)),
        **dict.fromkeys(["3/10", "03 / 10", f" +3{NO_BREAK_SPACE}/10 "], (3, 10)),
        **{
            "7/3": (7, 3),
            "0/0": (0, 0),
            "-1/3": (-1, 3),
            "1/2147483647": (1, 2**31 - 1),
        },
        **dict.fromkeys(invalid_values, (None, None)),
    }
    assert (
        cleaned("parcela_texto", expected, "num_parcela", "total_parcelas") == expected
    )


def test_dirty_values_flags_missing_and_unparseable_values_but_not_zeros(spark):
    lines_df = make_lines_df(
        spark,
        {
            "valor_brl": "0.004",
            "valor_usd": "0e999999",
            "cotacao": "-0",
            "parcela_texto": "9/4",
        },
        {"valor_brl": " R$ 5", "data_compra": None},
        {"cotacao": " ", "parcela_texto": None},
    )
    assert sorted(collect_rows(dirty_values(lines_df).drop("arquivo_origem"))) == [
        (2, "data_compra", None, "ausente"),
        (2, "valor_brl", " R$ 5", "ilegivel"),
        (3, "cotacao", " ", "ilegivel"),
        (3, "parcela_texto", None, "ausente"),
    ]


def test_extracts_account_and_due_date_from_path(spark):
    expected = {
        "banco/conta_1/Fatura_2024-02-29.csv": ("banco/conta_1", date(2024, 2, 29)),
        "Fatura_2024-03-10.csv": ("", date(2024, 3, 10)),
        "ação/Fatura_2023-02-29.csv": ("ação", None),
        "Fatura_2024-03-10.csv/Copia_Fatura_2024-03-10.csv": (
            "Fatura_2024-03-10.csv",
            None,
        ),
        "a/Fatura_2024-3-10.csv": ("a", None),
    }
    lines_df = make_lines_df(spark, *({"arquivo_origem": path} for path in expected))
    actual = collect_rows(
        lines_df.select("arquivo_origem", extract_account(), extract_due_date())
    )
    assert {path: (account, due_date) for path, account, due_date in actual} == expected


def test_rounded_ratio_avoids_double_rounding(spark):
    cases = {("100.00", 20001): "0.00", ("240.50", 4): "60.13", ("-0.05", 2): "-0.03"}
    means_df = spark.range(1).select(
        *(rounded_ratio(total, f"{n}L") for total, n in cases)
    )
    assert collect_rows(means_df) == [tuple(map(Decimal, cases.values()))]
    assert collect_rows(spark.range(1).select(rounded_ratio("1.00", "id"))) == [(None,)]
