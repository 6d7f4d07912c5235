"""Tests for the analysis jobs, using synthetic inputs whose results can be verified by hand."""

import random
from datetime import date, timedelta
from decimal import Decimal

from cardmart.plans import analysis
from tests.support import (
    force_large_scale_plans,
    make_date_record,
    make_line_records,
    losing_shuffle_output,
    purchase,
    collect_rows,
    write_tables,
)


def test_refunds_match_lifo_in_one_large_group_despite_shuffle_loss(spark, tmp_path):
    rng = random.Random(0)
    lines = [(rng.randrange(5), rng.random() < 0.5, txn_id) for txn_id in range(20_000)]
    expected, unmatched_purchases = [], []
    for day, is_credit, txn_id in sorted(lines):
        if not is_credit:
            unmatched_purchases.append((txn_id, day))
        elif unmatched_purchases:
            purchase_id, purchase_day = unmatched_purchases.pop()
            expected.append((txn_id, -10, purchase_id, day - purchase_day))
        else:
            expected.append((txn_id, -10, None, None))

    folder = write_tables(
        tmp_path,
        dim_data=[
            make_date_record(day, date(2030, 1, 1) + timedelta(day)) for day in range(5)
        ],
        fato_transacao=[
            purchase(txn_id, id_data=day, valor_brl=Decimal(-10 if is_credit else 10))
            for day, is_credit, txn_id in lines
        ],
    )
    with force_large_scale_plans(spark), losing_shuffle_output(spark):
        assert sorted(collect_rows(analysis.match_refunds(spark, folder))) == sorted(
            expected
        )


def test_reports_only_unambiguous_price_changes(spark, tmp_path):
    prices_by_card = {
        1: [[10]] * 3 + [[12]] * 3,
        2: [[10]] * 3 + [[]] + [[12]] * 3,
        3: [[10, 20]] * 3 + [[12, 25]] * 3,
    }
    charges = [
        {"id_titular": card, "id_data": month, "valor_brl": Decimal(price)}
        for card, monthly_prices in prices_by_card.items()
        for month, prices in enumerate(monthly_prices, 1)
        for price in prices
    ]
    folder = write_tables(
        tmp_path,
        dim_data=[
            make_date_record(month, date(2030, month, 28)) for month in range(1, 8)
        ],
        fato_transacao=[
            purchase(txn_id, **charge) for txn_id, charge in enumerate(charges)
        ],
    )
    assert collect_rows(analysis.subscription_price_changes(spark, folder)) == [
        (1, 1, "BRL", date(2030, 4, 1), 10, 12, 0.2, 24)
    ]


def test_payment_coverage_uses_next_month_payments(spark, tmp_path):
    def make_line(month, amount, merchant="LOJA"):
        path = f"a/Fatura_2030-{month:02d}-10.csv"
        return {
            "arquivo_origem": path,
            "valor_brl": amount,
            "nome_estabelecimento": merchant,
        }

    lines = make_line_records(
        *(make_line(1, "100"), make_line(1, "-20")),
        *(make_line(2, "50"), make_line(2, "-80", "Quitação da fatura")),
        *(make_line(3, "30"), make_line(3, "-10", "PAGAMENTO")),
        *(make_line(4, "5"), make_line(6, "-5"), make_line(7, "1")),
    )
    coverage_df = analysis.payment_coverage(
        spark, write_tables(tmp_path, statement_lines=lines)
    )
    assert [row[2:] for row in sorted(collect_rows(coverage_df))] == [
        (80, 80, 1.0, "integral"),
        (50, 10, 0.2, "parcial"),
        (30, 0, 0.0, "sem_pagamento"),
        (5, None, None, "sem_fatura_seguinte"),
        (-5, 0, None, "nada_devido"),
        (1, None, None, "sem_fatura_seguinte"),
    ]


def test_detects_category_rename_when_most_merchants_move_to_same_new_name(
    spark, tmp_path
):
    stored_categories = {"A": 1, "B": 1, "C": 1, "CLOSED": 1, "D": 2, "E": 2}
    incoming_categories = {
        "A": "Streaming",
        "B": "Streaming",
        "C": "Mercado",
        "D": "Feira",
        "E": "Feira",
    }
    folder = write_tables(
        tmp_path,
        dim_categoria=[
            {"id_categoria": 1, "nome_categoria": "Locadora"},
            {"id_categoria": 2, "nome_categoria": "Mercado"},
        ],
        dim_estabelecimento=[
            {"id_estabelecimento": n, "nome_estabelecimento": name}
            for n, name in enumerate(stored_categories)
        ],
        fato_transacao=[
            purchase(n, id_estabelecimento=n, id_categoria=category_id)
            for n, category_id in enumerate(stored_categories.values())
        ],
        statement_lines=make_line_records(
            *(
                {
                    "nome_estabelecimento": name,
                    "nome_categoria": incoming_categories[name],
                }
                for name in incoming_categories
            )
        ),
    )
    renames = collect_rows(analysis.category_renames(spark, folder))
    assert renames == [("Locadora", "Streaming", 2, 2 / 3)]
