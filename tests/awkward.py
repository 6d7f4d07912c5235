"""Small edge-case input tables with many ties, duplicates, nulls, orphaned keys and extreme values.

All cardholders, merchants and corrupted strings here are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cardmart.schema import FILE_HEADERS, TEXT_COLUMNS
from tests.support import make_date_record

NO_BREAK_SPACE = chr(0xA0)

_HOLDERS = [
    "ANA",
    "ana",
    "BETO",
    "ÉDER",
    "CAIO",
    "DORA",
    "Desconhecido",
    "CARTAO EMPRESARIAL",
    "Cartao Empresarial",
    "-",
    "",
]
_CATEGORIES = [
    "Hospedagem",
    "Mobilidade urbana",
    "Refeições fora de casa",
    "Não categorizado",
    "Água",
    *(f"Ramo {letter}" for letter in "ABCDEFGH"),
]
_MERCHANTS = [
    "PADARIA CENTRAL 12",
    "PGZ *Padaria Central",
    "PADARIA CENTRA",
    "PADARIA CNTRA",
    "PADARIA CNTR",
    "PADARIA CNT",
    "PADARIA CN",
    "ABCDE*PADARIA",
    "BAR",
    "bar 2",
    "BA",
    "123",
    "456",
    "",
    "Não informado",
    "AÇAÍ DO PORTO VELHO",
    "AA DO PORTO VELHO",
    "LOJA " * 250,
    "LOJA " * 249 + "LJA",
    chr(0xFF21),
    chr(0x1F600),
]
_RAW_FIELD_VALUES = {
    "data_compra": [
        *["05/01/2024"] * 6,
        "5/1/2024",
        "31/12/2023",
        "29/02/2024",
        "01/11/2023",
        "29/02/2023",
        "05/01/2024 ",
        "2024-01-05",
        "05/01/24",
        "01/01/0000",
        "",
        None,
    ],
    "nome_titular": [
        *["ANA"] * 8,
        *_HOLDERS,
        "\tANA ",
        f"{NO_BREAK_SPACE}BETO",
        " ",
        None,
    ],
    "final_cartao": [*["0042"] * 6, "42", " 0042 ", "", None],
    "nome_categoria": [*_CATEGORIES[:6], "Nova", " Água ", "-", " - ", " ", None],
    "nome_estabelecimento": [
        *["BAR"] * 12,
        *_MERCHANTS,
        'A "B"; C',
        "A\nB",
        " - ",
        "  ",
        None,
    ],
    "parcela_texto": [
        *["Única"] * 8,
        "ÚNICA",
        " unica",
        "",
        "1/3",
        "02 / 03",
        "3/3",
        "1/40",
        "9/4",
        "0/0",
        "-1/3",
        "1/2147483647",
        "1/2147483648",
        "1/2/3",
        "x",
        None,
    ],
    "valor_usd": ["0", "0", "0", "2,50", "-", None],
    "cotacao": ["0", "0", "5,12345", "-", None],
    "valor_brl": [
        *["10.00"] * 8,
        "10,00",
        " 7.5 ",
        "-10",
        "-0.005",
        "0.004",
        "1e3",
        "1.234,56",
        "R$ 5",
        "9999999999999999.99",
        "99999999999999999",
        "",
        None,
    ],
}
_PATHS = [
    *(
        f"conta_{n}/Fatura_2024-{month:02d}-10.csv"
        for n in range(6)
        for month in (1, 2, 5, 12)
    ),
    "conta_1/Fatura_2024-12-25.csv",
    "conta_1/Fatura_2025-02-30.csv",
    "conta_2/Fatura_final.csv",
    "Fatura_2024-03-10.csv",
    "banco/conta 9/Fatura_2024-03-10.csv",
    "conta_7/Fatura_.csv",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    lines = [line for path in _PATHS for line in _generate_statement(rng, path)]
    tables = {
        "statement_files": [
            _file(rng, path) for path in [*_PATHS, "conta_1/fatura_x.csv", "a.txt"]
        ],
        "statement_lines": lines,
        "statement_reissues": _generate_reissues(rng, lines),
        **_generate_warehouse(rng),
    }
    old_paths = [
        f"conta_0/Fatura_{day}.csv"
        for day in ("2023-08-31", "2023-09-01", "2023-02-30")
    ]
    transaction_ids = [
        *(row["id_transacao"] for row in tables["fato_transacao"][50:]),
        200_000,
    ]
    origins = [
        {
            "id_transacao": transaction_id,
            "arquivo_origem": rng.choice([*_PATHS, *old_paths]),
            "linha_origem": line_number,
            "versao": rng.choice([1] * 40 + [3]),
        }
        for line_number, transaction_id in enumerate(transaction_ids, 1)
    ]
    return {
        **tables,
        "fato_origem": origins,
        "stored_reissues": _generate_reissues(rng, lines),
    }


def _generate_raw_fields(rng: random.Random) -> dict:
    return {name: rng.choice(values) for name, values in _RAW_FIELD_VALUES.items()}


def _generate_statement(rng: random.Random, path: str) -> list[dict]:
    num_lines = 300 if path == _PATHS[0] else rng.choice([1, 2, 30])
    received_at = datetime(2024, 1, 9, 23, 30) + timedelta(
        days=rng.choice([0, 1, 2, 300])
    )
    return [
        {
            "arquivo_origem": path,
            "linha_origem": line_number,
            "recebido_em": received_at,
            **_generate_raw_fields(rng),
        }
        for line_number in rng.sample(range(1, 400), num_lines)
    ]


def _generate_reissues(rng: random.Random, lines: list[dict]) -> list[dict]:
    reissues = []
    for path in [*_PATHS[::4], "conta_8/Fatura_2024-01-10.csv"]:
        for version in rng.sample(range(2, 6), rng.randint(1, 3)):
            retained_lines = [
                line
                for line in lines
                if line["arquivo_origem"] == path and rng.random() < 0.8
            ]
            numbered_lines = enumerate(
                [*_generate_statement(rng, path)[:2], *retained_lines], 1
            )
            reissues += [
                {**line, "versao": version, "linha_origem": line_number}
                for line_number, line in numbered_lines
            ]
    reissues += rng.sample(reissues, len(reissues) // 3)
    rng.shuffle(reissues)
    return reissues


def _file(rng: random.Random, path: str) -> dict:
    def format_csv_field(value: str | None) -> str:
        if value is None:
            return rng.choice(["", "N/A", '"null"'])
        return (
            '"' + value.replace('"', '""') + '"' if set(value) & set('";\n') else value
        )

    columns = rng.choice(
        [TEXT_COLUMNS, TEXT_COLUMNS, rng.sample(TEXT_COLUMNS, rng.randint(7, 9))]
    )
    records = [[FILE_HEADERS[name] for name in columns]]
    records += [
        [format_csv_field(_generate_raw_fields(rng)[name]) for name in columns]
        for _ in range(rng.choice([0, 3, 70]))
    ]
    text = rng.choice(["\n", "\r\n", "\n \n"]).join(
        ";".join(record) for record in records
    )
    suffix = rng.choice(["", "\n", "\n", "\nshort", '\n"cut', "\n" + ";" * 9])
    content = rng.choice([text + suffix] * 8 + [chr(0xFEFF) + text, " \n"])
    return {
        "arquivo_origem": path,
        "recebido_em": datetime(2025, 3, 1),
        "conteudo": content,
    }


def _generate_warehouse(rng: random.Random) -> dict[str, list[dict]]:
    days = [date(2022, 11, 30) + timedelta(days=offset) for offset in range(0, 440, 29)]
    dates = [
        make_date_record(500 - 7 * n, day)
        for n, day in enumerate([*days, days[9], None, None])
    ]
    dates[3]["mes"] = dates[5]["ano"] = dates[6]["data_completa"] = dates[8][
        "dia_semana"
    ] = None
    holders = [
        {
            "id_titular": 31 * n - 40,
            "nome_titular": name,
            "final_cartao": rng.choice(["0042", ""]),
        }
        for n, name in enumerate([*_HOLDERS, "ANA", "ANA", "CARTAO EMPRESARIAL"])
    ]
    categories = [
        {"id_categoria": 90 - 2 * n, "nome_categoria": name}
        for n, name in enumerate(["Hospedagem", "Não categorizado", *_CATEGORIES])
    ]
    merchants = [
        {"id_estabelecimento": (n * 7 % 23) << 33, "nome_estabelecimento": name}
        for n, name in enumerate([*_MERCHANTS, "BAR"])
    ]

    def sample_foreign_key(rows: list[dict], id_column: str) -> int:
        ids = [*(row[id_column] for row in rows), -999, -998]
        return rng.choices(ids, [12 if n < 2 else 1 for n in range(len(ids))])[0]

    amounts = [
        *["10.00"] * 8,
        *["-10.00"] * 6,
        "0.01",
        "0.02",
        "0",
        "20.25",
        "50.50",
        "50.51",
        "-300",
        "900",
    ]
    facts = []
    for transaction_id in rng.sample(range(1, 100_000), 1500):
        installment_number, installment_count = rng.choice(
            [
                *[(1, 1)] * 6,
                (1, 4),
                (2, 4),
                (4, 4),
                (7, 7),
                (9, 4),
                (0, 0),
                (None, None),
            ]
        )
        facts.append(
            {
                "id_transacao": transaction_id,
                "id_data": sample_foreign_key(dates[9:] + dates[:9], "id_data"),
                "id_titular": sample_foreign_key(holders, "id_titular"),
                "id_categoria": sample_foreign_key(categories, "id_categoria"),
                "id_estabelecimento": sample_foreign_key(
                    merchants, "id_estabelecimento"
                ),
                "valor_brl": Decimal(
                    "9999999999999999.99" if len(facts) < 12 else rng.choice(amounts)
                ),
                "valor_usd": Decimal(
                    rng.choice(["0", "0", "0", "2.00", "10.00", "-1"])
                ),
                "cotacao": Decimal(rng.choice(["0", "5", "5.0505", "5.0506", "-1"])),
                "parcela_texto": rng.choice(["Única", " ", "", None]),
                "num_parcela": installment_number,
                "total_parcelas": installment_count,
            }
        )
    return {
        "dim_data": dates,
        "dim_titular": holders,
        "dim_categoria": categories,
        "dim_estabelecimento": merchants,
        "fato_transacao": facts,
    }
