"""Test each analysis on small synthetic datasets against hand-computed rows and column types."""

from datetime import date
from decimal import Decimal

import pytest

from cardmart.plans import analysis, dashboards, exploration
from tests.support import make_date_record, make_line_records, purchase, write_tables

# Sentinel name or date that produces a foreign key with no matching dimension row.
ORPHAN = "?"
MONEY = "decimal(18,2)"
TOTAL = "decimal(28,2)"
RATE = "decimal(18,4)"


def fact(
    amount,
    day="2030-01-05",
    card="ANA 1",
    shop="A",
    category="Mercado",
    plan=(1, 1),
    **more,
):
    return {"keys": (day, card, category, shop), "amount": amount, "plan": plan, **more}


def make_line(statement, amount, **overrides):
    account, _, due_date = statement.rpartition(" ")
    source_file = f"{account}/Fatura_{due_date}.csv".lstrip("/")
    return {"arquivo_origem": source_file, "valor_brl": str(amount), **overrides}


def make_star_schema(*facts):
    """Build the fact table and four dimensions, assigning IDs from 1 in first-seen order."""
    dimension_key_maps = [{}, {}, {}, {}]
    fact_rows = []
    for transaction_id, row in enumerate(facts, 1):
        foreign_keys = (
            -1 if key == ORPHAN else key_map.setdefault(key, len(key_map) + 1)
            for key_map, key in zip(dimension_key_maps, row["keys"])
        )
        fact_rows.append(
            purchase(
                transaction_id,
                **dict(
                    zip(
                        ("id_data", "id_titular", "id_categoria", "id_estabelecimento"),
                        foreign_keys,
                    )
                ),
                **dict(zip(("num_parcela", "total_parcelas"), row["plan"])),
                valor_brl=Decimal(str(row["amount"])),
                valor_usd=Decimal(row.get("usd", 0)),
                cotacao=Decimal(row.get("rate", 0)),
            )
        )
    days, cards, categories, merchants = (
        key_map.items() for key_map in dimension_key_maps
    )
    return {
        "fato_transacao": fact_rows,
        "dim_data": [
            make_date_record(n, day and date.fromisoformat(day)) for day, n in days
        ],
        "dim_titular": [
            {"id_titular": n, "nome_titular": card[:-2], "final_cartao": card[-1]}
            for card, n in cards
        ],
        "dim_categoria": [
            {"id_categoria": n, "nome_categoria": name} for name, n in categories
        ],
        "dim_estabelecimento": [
            {"id_estabelecimento": n, "nome_estabelecimento": name}
            for name, n in merchants
        ],
    }


def make_staging_tables(*lines):
    return {"statement_lines": make_line_records(*lines)}


def normalize_rows(rows):
    """Return sorted rows with dates as ISO strings and all numbers as rounded floats."""

    def normalize_value(value):
        if isinstance(value, date):
            return value.isoformat()
        return (
            round(float(value), 9) + 0.0
            if type(value) in (int, float, Decimal)
            else value
        )

    return sorted((tuple(map(normalize_value, row)) for row in rows), key=repr)


@pytest.fixture
def check(spark, tmp_path):
    def assert_job_output(job, tables, types, expected):
        result_df = job(spark, write_tables(tmp_path, **tables))
        assert [dtype for _, dtype in result_df.dtypes] == types.split()
        assert normalize_rows(result_df.collect()) == normalize_rows(expected)

    return assert_job_output


def test_balance_carries_over_year_end_and_missing_statement(check):
    tables = make_staging_tables(
        make_line("a 2030-02-01", 5),
        make_line("a 2029-12-31", 10),
        make_line("a 2029-12-31", 10),
        make_line("a 2030-02-01", -20),
        make_line("a 2030-02-30", 0),
        make_line("2030-01-10", -1),
    )
    check(
        analysis.statement_balances,
        tables,
        f"string string date bigint {TOTAL} {TOTAL} {TOTAL} int",
        [
            ("a/Fatura_2029-12-31.csv", "a", "2029-12-31", 2, 20, 0, 20, None),
            ("a/Fatura_2030-02-01.csv", "a", "2030-02-01", 2, 5, -20, 5, 2),
            ("a/Fatura_2030-02-30.csv", "a", None, 1, 0, 0, 5, None),
            ("Fatura_2030-01-10.csv", "", "2030-01-10", 1, 0, -1, -1, None),
        ],
    )


def test_billing_lag_can_be_negative_or_null(check):
    tables = make_staging_tables(
        make_line("a 2029-12-31", 10),
        make_line("a 2030-03-01", 10),
        make_line("b 2030-03-20", 10),
        make_line("a final", 10),
        make_line("a 2030-03-01", -7),
        make_line("a 2030-03-01", 3, data_compra="?"),
    )
    check(
        analysis.billing_lag,
        tables,
        f"date date int bigint {TOTAL} double",
        [
            ("2030-01-01", "2029-12-01", -1, 1, 10, 0.25),
            ("2030-01-01", "2030-03-01", 2, 2, 20, 0.5),
            ("2030-01-01", None, None, 1, 10, 0.25),
            (None, "2030-03-01", None, 1, 3, 1),
        ],
    )


def test_installment_plans_count_missing_and_duplicate_installments(check):
    tables = make_star_schema(
        fact(10, plan=(2, 5)),
        fact(11, plan=(5, 5)),
        fact(9, plan=(5, 5)),
        fact(4, plan=(1, 2)),
        fact(99, plan=(6, 5)),
        fact(-10, plan=(3, 5)),
        fact(99, None, plan=(3, 5)),
        fact(99),
    )
    check(
        analysis.installment_plans,
        tables,
        f"bigint bigint date int int int bigint bigint {TOTAL} {MONEY} boolean",
        [
            (1, 1, "2030-01-05", 5, 2, 5, 2, 1, 30, 9, True),
            (1, 1, "2030-01-05", 2, 1, 1, 0, 0, 4, 4, False),
        ],
    )


def test_future_installments_project_only_latest_statement_up_to_24_months(check):
    amount_by_installment = {"1/3": 10, "2/3": 5, "3/3": 99, "1/40": 1, "0/3": 99}
    tables = make_staging_tables(
        *(
            make_line("a 2029-11-20", amount, parcela_texto=plan)
            for plan, amount in amount_by_installment.items()
        ),
        make_line("a 2029-10-20", 99, parcela_texto="1/9"),
        make_line("a later", 99, parcela_texto="1/9"),
    )
    remaining_months = [
        ("a", f"{2030 + n // 12}-{n % 12 + 1:02d}-01", 1, 1) for n in range(1, 23)
    ]
    expected = [
        ("a", "2029-12-01", 3, 16),
        ("a", "2030-01-01", 2, 11),
        *remaining_months,
    ]
    check(analysis.future_installments, tables, f"string date bigint {TOTAL}", expected)


def test_reissue_changes_ignore_line_order_and_whitespace_padding(check):
    latest_lines = [
        make_line("a 1", 7),
        make_line("a 1", " 5,00", nome_titular="ANA LIMA\t"),
        make_line("a 1", 10),
    ]
    reissue_records = (
        make_line_records(*({**row, "versao": 3} for row in latest_lines)) * 2
    )
    tables = {
        **make_staging_tables(
            make_line("a 1", 10),
            make_line("a 1", 10),
            make_line("a 1", 5),
            make_line("b 1", 1),
        ),
        "statement_reissues": [
            *reissue_records,
            *make_line_records(make_line("a 1", 99, versao=2)),
        ],
    }
    charge = (
        "a/Fatura_1.csv",
        "2030-01-05",
        "ANA LIMA",
        "0042",
        "Mercado",
        "LOJA A",
        1,
        1,
    )
    check(
        analysis.reissue_changes,
        tables,
        f"string date string string string string int int {MONEY} bigint bigint {TOTAL}",
        [(*charge, 10, 2, 1, -10), (*charge, 7, 0, 1, 7)],
    )


def test_accounts_link_transitively_by_non_generic_holder_names(check):
    holders = [
        ("c", "ANA", 1),
        ("b", " ANA", -5),
        ("b", "BETO", 2),
        ("a", "BETO", 0),
        ("a", "cartao empresarial", 4),
        ("d", "cartao empresarial", 8),
        ("e", "ana", -1),
    ]
    check(
        analysis.linked_accounts,
        make_staging_tables(
            *(
                make_line(f"{account} 1", n, nome_titular=name)
                for account, name, n in holders
            )
        ),
        f"string string bigint bigint {TOTAL}",
        [
            *((account, "a", 3, 2, 7) for account in "abc"),
            ("d", "d", 1, 0, 8),
            ("e", "e", 1, 1, 0),
        ],
    )


def test_duplicate_charges_exclude_distinct_installments_but_include_null_ones(check):
    tables = make_star_schema(
        fact(10, plan=(1, 2)),
        fact(10, plan=(2, 2)),
        *[fact(10, plan=(None, None))] * 3,
        *[fact(10, None), fact(-10), fact(10, ORPHAN)] * 2,
    )
    types = f"bigint bigint bigint date {MONEY} bigint {TOTAL}"
    check(
        analysis.duplicate_charges, tables, types, [(3, 1, 1, "2030-01-05", 10, 3, 20)]
    )


def test_refund_requires_purchase_on_same_card(check):
    tables = make_star_schema(
        fact(10),
        fact(-30),
        fact(-4, card="ANA 2"),
        fact(0, "2030-02-01"),
        fact(99, ORPHAN, shop="B"),
        fact(-2, None, shop="B"),
        fact(99, card=ORPHAN),
    )
    check(
        analysis.net_spend,
        tables,
        f"string int int {TOTAL} {TOTAL} {TOTAL} {TOTAL}",
        [("ANA", 2030, 1, 10, -30, -4, -20), ("ANA", None, None, 0, -2, 0, -2)],
    )


def test_recurring_charges_span_year_end_but_not_missing_months(check):
    days = [
        "2029-11-30",
        "2029-12-01",
        "2029-12-01",
        "2030-01-31",
        "2030-03-01",
        "2030-04-01",
    ]
    tables = make_star_schema(
        *(fact(10, day) for day in days),
        *(fact(n, f"2030-0{n}-09", usd=2) for n in (1, 2, 3)),
        *(fact(7, f"2030-0{n}-09", plan=(n, 3)) for n in (1, 2, 3)),
    )
    check(
        analysis.recurring_charges,
        tables,
        f"bigint bigint string {MONEY} date date int bigint {TOTAL}",
        [
            (1, 1, "BRL", 10, "2029-11-30", "2030-01-31", 3, 4, 40),
            (1, 1, "USD", 2, "2030-01-09", "2030-03-09", 3, 3, 6),
        ],
    )


def test_fees_match_foreign_purchases_one_to_one_by_rank(check):
    tables = make_star_schema(
        fact(50, usd=10),
        fact(50, usd=10),
        fact(100, usd=20),
        fact(2),
        fact(4),
        fact(9, shop="B"),
    )
    check(
        analysis.foreign_purchase_costs,
        tables,
        f"bigint {MONEY} {MONEY} bigint {MONEY} {TOTAL} double",
        [
            (3, 20, 100, 5, 4, 104, 5.2),
            (1, 10, 50, 4, 2, 52, 5.2),
            (2, 10, 50, None, None, 50, 5),
        ],
    )


def test_exchange_rate_tolerance_includes_exactly_one_percent(check):
    tables = make_star_schema(
        fact(50.5, usd=10, rate=5),
        fact(-60.61, usd=10, rate=6),
        fact(50, usd=10),
        fact(70, ORPHAN, usd=10, rate=7),
        fact(1, rate=9),
    )
    check(
        analysis.exchange_rate_audit,
        tables,
        f"bigint date {RATE} double boolean {RATE}",
        [
            (1, "2030-01-05", 5, 5.05, False, 5),
            (2, "2030-01-05", 6, 6.061, True, 5),
            (3, "2030-01-05", 0, 5, True, 5),
            (4, None, 7, 7, False, None),
        ],
    )


def test_outliers_must_strictly_exceed_upper_iqr_bound(check):
    amounts = [1, 1, 2, 3, 3, 3, 4, 10, 10.01, -50]
    tables = make_star_schema(
        *map(fact, amounts), fact(999, category="Casa"), fact(999, category=ORPHAN)
    )
    types = f"bigint string {MONEY} {MONEY} {MONEY}"
    check(analysis.purchase_outliers, tables, types, [(9, "Mercado", 10.01, 2, 4)])


def test_category_trends_fill_missing_months_and_reset_ytd_total(check):
    tables = make_star_schema(
        fact(10, "2029-12-31"),
        fact(5, "2030-01-01"),
        fact(30, "2030-12-01"),
        fact(99, None),
        fact(99, "2020-01-01", category=ORPHAN),
    )
    zero_spend_months = [
        ("Mercado", f"2030-{n:02d}-01", 0, None, None, 5) for n in range(3, 12)
    ]
    check(
        analysis.category_trends,
        tables,
        f"string date {TOTAL} double double {TOTAL}",
        [
            ("Mercado", "2029-12-01", 10, None, None, 10),
            ("Mercado", "2030-01-01", 5, -0.5, None, 5),
            ("Mercado", "2030-02-01", 0, -1, None, 5),
            *zero_spend_months,
            ("Mercado", "2030-12-01", 30, None, 2, 35),
        ],
    )


def test_rolling_window_covers_current_and_preceding_29_days(check):
    tables = make_star_schema(
        fact(1, "2029-12-31"),
        *[fact(2, "2030-01-29")] * 2,
        fact(8, "2030-01-30"),
        fact(-5, "2030-01-10"),
        fact(7, card=ORPHAN),
    )
    check(
        analysis.rolling_card_spend,
        tables,
        f"bigint date {TOTAL} bigint {TOTAL} int",
        [
            (1, "2029-12-31", 1, 1, 1, None),
            (1, "2030-01-29", 4, 3, 5, 29),
            (1, "2030-01-30", 8, 3, 12, 1),
            (-1, "2030-01-05", 7, 1, 7, None),
        ],
    )


def test_cohorts_ignore_installments_after_the_first(check):
    tables = make_star_schema(
        fact(99, "2029-03-01", plan=(10, 12)),
        fact(99, "2029-05-01", plan=(None, None)),
        fact(1, "2029-11-30"),
        fact(2, "2029-12-01", "BETO 1"),
        fact(4, "2029-12-31", "CAIO 1"),
        fact(8, "2030-02-01", "CAIO 1", plan=(1, 3)),
        fact(8, "2030-02-01", "CAIO 1", plan=(2, 3)),
    )
    check(
        analysis.card_cohort_retention,
        tables,
        f"date int bigint {TOTAL} double boolean",
        [
            ("2029-11-01", 0, 1, 1, 1, True),
            ("2029-12-01", 0, 2, 6, 1, False),
            ("2029-12-01", 2, 1, 8, 0.5, False),
        ],
    )


def test_itemset_with_exactly_five_percent_support_is_frequent(check):
    tables = make_star_schema(
        *(fact(1, card=f"C{n} 1") for n in range(40)),
        *(fact(1, card=f"C{n} 1", category="Água") for n in (0, 1, 1)),
        fact(1, card="C0 1", category="Casa"),
        fact(1, card="D 1", category="Não categorizado"),
    )
    expected = [
        ("Mercado", 1, 40, 1),
        ("Água", 1, 2, 0.05),
        ("Mercado | Água", 2, 2, 0.05),
    ]
    check(analysis.frequent_category_sets, tables, "string int bigint double", expected)


def test_merchant_ranking_breaks_ties_by_code_point(check):
    tables = make_star_schema(
        fact(5, shop="a"),
        fact(5, shop="Z"),
        *[fact(5, shop="É")] * 2,
        fact(-9, shop="É"),
        fact(99, shop=ORPHAN),
    )
    expected = [(1, "É", 10, 10, 0.5), (2, "Z", 5, 15, 0.75), (3, "a", 5, 20, 1)]
    types = f"bigint string {TOTAL} {TOTAL} double"
    check(analysis.merchant_concentration, tables, types, expected)


def test_holder_share_denominator_includes_merchants_outside_top_ten(check):
    tables = make_star_schema(
        *(fact(1, shop=shop) for shop in "KJIHGFEDCBA"), fact(9, card="ANA 2", shop="K")
    )
    tied_rows = [
        ("ANA", rank, shop, 1, 1, 0.05) for rank, shop in enumerate("ABCDEFGHI", 2)
    ]
    types = f"string int string bigint {TOTAL} double"
    check(
        analysis.top_merchants_per_holder,
        tables,
        types,
        [("ANA", 1, "K", 2, 10, 0.5), *tied_rows],
    )


def test_merchant_aliases_group_transitively_by_prefix_of_at_least_ten_letters(check):
    names = [
        "PG *Padaria Nova 12",
        "PADARIA NOV",
        "PADARIA NO",
        "PADARIA NOVAS",
        "123",
        "456",
    ]
    tables = make_star_schema(*(fact(n - 1, shop=name) for n, name in enumerate(names)))
    check(
        analysis.merchant_alias_groups,
        tables,
        f"bigint bigint bigint {TOTAL}",
        [
            (1, 1, 3, 2),
            (2, 1, 3, 2),
            (4, 1, 3, 2),
            (3, 3, 1, 1),
            (5, 5, 1, 3),
            (6, 6, 1, 4),
        ],
    )


def test_category_history_spans_inactive_months_and_breaks_ties_by_name(check):
    monthly_categories = [
        ("2029-11", "B"),
        ("2030-02", "B"),
        ("2030-03", "B"),
        ("2030-03", "A"),
        ("2030-04", "Não categorizado"),
        ("2030-05", "B"),
    ]
    check(
        analysis.merchant_category_history,
        make_star_schema(
            *(
                fact(1, f"{month}-15", category=name)
                for month, name in monthly_categories
            )
        ),
        "bigint date date string bigint",
        [
            (1, "2029-11-01", "2030-03-01", "B", 2),
            (1, "2030-03-01", "2030-05-01", "A", 2),
            (1, "2030-05-01", None, "B", 1),
        ],
    )


def test_card_spelling_variants_map_to_most_frequent_spelling(check):
    cards = [*[("JOÃO SÁ", "0042")] * 2, ("joao  sa", "42"), ("JOÃO SÁ", "0043")]
    cards += [("b", "1"), ("B", "1")]
    check(
        analysis.card_spelling_variants,
        make_staging_tables(
            *({"nome_titular": name, "final_cartao": suffix} for name, suffix in cards)
        ),
        "string string bigint string string",
        [("joao  sa", "42", 1, "JOÃO SÁ", "0042"), ("b", "1", 1, "B", "1")],
    )


def test_relationship_check_counts_orphans_duplicate_keys_and_unreferenced_rows(check):
    tables = make_star_schema(
        fact(1, None), fact(0, card=ORPHAN), fact(-1, card=ORPHAN)
    )
    tables["dim_categoria"] += [
        {"id_categoria": 5, "nome_categoria": name} for name in "XY"
    ]
    check(
        exploration.check_relationships,
        tables,
        "string bigint bigint bigint bigint boolean",
        [
            ("dim_data", 0, 0, 0, 0, True),
            ("dim_titular", 2, 1, 0, 0, False),
            ("dim_categoria", 0, 0, 1, 2, False),
            ("dim_estabelecimento", 0, 0, 0, 0, True),
        ],
    )


def test_overview_includes_null_attributes_only_when_their_slicer_is_unset(check):
    def make_visual_rows(holder, year, categories, months):
        total, count = map(sum, zip(*(row[1:] for row in categories)))
        return [
            (holder, year, "kpi", None, None, None, total, count, total / count),
            *(
                (holder, year, "categoria", c, None, None, t, n, t / n)
                for c, t, n in categories
            ),
            *(
                (holder, year, "mes", None, *month, t, n, t / n)
                for *month, t, n in months
            ),
        ]

    check(
        dashboards.dashboard_overview,
        make_star_schema(
            fact(1), fact(2, None), fact(4, card=ORPHAN, category=ORPHAN), fact(-8)
        ),
        f"string int string string int int {TOTAL} bigint double",
        [
            *make_visual_rows("ANA", 2030, [("Mercado", 1, 1)], [(2030, 1, 1, 1)]),
            *make_visual_rows(
                "ANA", None, [("Mercado", 3, 2)], [(2030, 1, 1, 1), (None, None, 2, 1)]
            ),
            *make_visual_rows(
                None, 2030, [("Mercado", 1, 1), (None, 4, 1)], [(2030, 1, 5, 2)]
            ),
            *make_visual_rows(
                None,
                None,
                [("Mercado", 3, 2), (None, 4, 1)],
                [(2030, 1, 5, 2), (None, None, 2, 1)],
            ),
        ],
    )


def test_behavior_dashboard_keeps_null_dates_and_unmatched_merchants(check):
    check(
        dashboards.dashboard_behavior,
        make_star_schema(
            fact(3), fact(1, None, shop=ORPHAN, plan=(None, None)), fact(-8)
        ),
        f"int string string bigint {TOTAL} double",
        [
            (2030, "pagamento", "À Vista", 1, 3, 1),
            (2030, "dia_semana", "Saturday", 1, 3, 1),
            (2030, "estabelecimento", "A", 1, 3, 1),
            (None, "pagamento", "À Vista", 1, 3, 0.75),
            (None, "pagamento", "Parcelado", 1, 1, 0.25),
            (None, "dia_semana", "Saturday", 1, 3, 0.75),
            (None, "dia_semana", None, 1, 1, 0.25),
            (None, "estabelecimento", "A", 1, 3, 0.75),
            (None, "estabelecimento", None, 1, 1, 0.25),
        ],
    )


def test_drilldown_distinguishes_null_date_groups_from_rollup_totals(check):
    def make_rollup_rows(period, *metrics):
        return [
            (level, *period[:level], *[None] * (4 - level), *metrics)
            for level in range(1, 5)
        ]

    check(
        dashboards.calendar_drilldown,
        make_star_schema(
            fact(1),
            fact(2),
            fact(4, card="ANA 2"),
            fact(-8, ORPHAN),
            fact(0, "2031-01-01"),
        ),
        f"int int int int int bigint {TOTAL} bigint {TOTAL}",
        [
            (0, None, None, None, None, 3, 7, 2, -8),
            *make_rollup_rows((2030, 1, 1, 5), 3, 7, 2, None),
            *make_rollup_rows((None,) * 4, None, None, None, -8),
        ],
    )


def test_category_month_matrix_is_null_for_months_without_purchases(check):
    tables = make_star_schema(
        fact(1), fact(2), fact(4, "2029-12-31"), fact(-8, "2030-02-01"), fact(9, None)
    )
    expected = [("Mercado", 2029, *[None] * 11, 4), ("Mercado", 2030, 3, *[None] * 11)]
    check(
        dashboards.category_month_matrix,
        tables,
        "string int" + f" {TOTAL}" * 12,
        expected,
    )
