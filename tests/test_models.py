"""Test model quality against baselines, data leakage and edge-case inputs."""

import math
import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import col

from cardmart import TableStore, read_warehouse
from cardmart.models.merchant_categories import classify_merchants, held_out_accuracy
from cardmart.models.spend_forecast import forecast_card_spend
from cardmart.models.unusual_purchases import compute_anomaly_scores
from cardmart.plans import models
from cardmart.plans.sql import load_named_sql
from tests.awkward import generate_edge_case_tables
from tests.support import (
    force_large_scale_plans,
    make_date_record,
    connect_duckdb,
    purchase,
    collect_rows,
    get_sample_folder,
    write_tables,
)

PURCHASES_SQL = f"({load_named_sql('wide_purchases')})"


def category_counts(folder, id_column):
    counts = {}
    query = f"""SELECT {id_column}, nome_categoria FROM {PURCHASES_SQL}
                WHERE nome_categoria != 'Não categorizado'"""
    for entity_id, category in connect_duckdb(folder).sql(query).fetchall():
        counts.setdefault(entity_id, Counter())[category] += 1
    return counts


def get_most_common(counts):
    return min(counts, key=lambda name: (-counts[name], name))


def test_merchant_classifier_beats_majority_class_baseline(spark, tmp_path):
    folder = get_sample_folder("sf0.01")
    rows = collect_rows(models.classify_merchants(spark, folder, str(tmp_path)))
    counts = category_counts(folder, "id_estabelecimento")
    assert (
        len(rows)
        == len({row[0] for row in rows})
        == len(connect_duckdb(folder).table("dim_estabelecimento"))
    )
    assert all(
        label == (get_most_common(counts[id]) if id in counts else None)
        for id, label, _ in rows
    )
    assert {row[2] for row in rows} <= {row[1] for row in rows} - {None}

    metrics = TableStore(spark, str(tmp_path)).notes[models.SUGGESTED_CATEGORIES]
    assert metrics["acuracia"] == np.mean(
        [label == predicted for _, label, predicted in rows if label]
    )
    assert metrics["acuracia"] > metrics["acuracia_base"] + 0.5


def test_merchant_classifier_has_no_label_leakage(spark, tmp_path):
    rng = random.Random(0)
    names = ["".join(rng.choices("ABCDEFGHIJKLMNOP", k=20)) for _ in range(400)]
    folder = write_tables(
        tmp_path,
        dim_categoria=[
            {"id_categoria": n, "nome_categoria": f"Ramo {n}"} for n in range(4)
        ],
        dim_estabelecimento=[
            {"id_estabelecimento": n, "nome_estabelecimento": name}
            for n, name in enumerate(names)
        ],
        fato_transacao=[
            purchase(n, id_estabelecimento=n, id_categoria=n % 4) for n in range(400)
        ],
    )
    predictions_df = classify_merchants(read_warehouse(spark, folder))
    assert held_out_accuracy(predictions_df).first().acuracia < 0.35


def test_segmentation_reduces_variance_and_assigns_nearest_centroid(spark):
    folder = get_sample_folder("sf0.01")
    rows = collect_rows(models.segment_cards(spark, folder))
    counts = {
        card: card_counts
        for card, card_counts in category_counts(folder, "id_titular").items()
        if card_counts.total() >= 20
    }
    assert sorted(row[:3] for row in rows) == sorted(
        (card, card_counts.total(), get_most_common(card_counts))
        for card, card_counts in counts.items()
    )

    categories = sorted(set().union(*counts.values()))
    profiles = np.array(
        [
            [counts[card][category] / total for category in categories]
            for card, total, _, _ in rows
        ]
    )
    segments = np.array([row[3] for row in rows])
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    assert ((profiles - centroids[segments]) ** 2).sum() <= 0.75 * total_sum_of_squares
    assert (distances.argmin(axis=1) == segments).mean() >= 0.9


def test_forecast_beats_naive_baseline_without_lookahead(spark, tmp_path):
    folder = get_sample_folder("sf0.01")
    rows = sorted(
        collect_rows(models.forecast_card_spend(spark, folder, str(tmp_path)))
    )
    expected = connect_duckdb(folder).sql(
        f"""SELECT id_titular, sum(if(inicio_mes = '2023-12-01', valor_brl, 0)),
                   sum(if(inicio_mes = '2024-01-01', valor_brl, 0))
            FROM {PURCHASES_SQL} GROUP BY ALL HAVING min(inicio_mes) < '2024-01-01' ORDER BY ALL"""
    )
    assert [row[:3] for row in rows] == expected.fetchall()
    metrics = TableStore(spark, str(tmp_path)).notes[models.SPEND_FORECASTS]
    assert metrics["erro_previsao"] < 0.9 * metrics["erro_repeticao"]

    warehouse = read_warehouse(spark, folder)
    history_df = warehouse.fact.join(
        warehouse["dim_data"].filter("ano < 2024"), "id_data", "left_semi"
    )
    backtest_rows = sorted(
        collect_rows(
            forecast_card_spend(warehouse.with_fact(history_df), date(2024, 1, 1))
        )
    )
    assert [row[3] for row in backtest_rows] == pytest.approx([row[3] for row in rows])


def test_injected_anomalies_rank_first_with_expected_reasons(spark, tmp_path):
    rng = random.Random(0)
    normal_purchases = [
        purchase(
            card * 1000 + day,
            id_titular=card,
            id_data=day,
            id_categoria=card % 20,
            id_estabelecimento=card % 20,
            valor_brl=Decimal(rng.randint(20, 40)),
        )
        for card in range(40)
        for day in range(300)
    ]
    defaults = {"id_data": 999, "valor_brl": Decimal(30)}
    anomalies = {
        "valor": purchase(-1, **{**defaults, "valor_brl": Decimal(900)}),
        "moeda": purchase(-2, **defaults, id_titular=21, valor_usd=Decimal(6)),
        "categoria": purchase(-3, **defaults, id_titular=2),
    }
    folder = write_tables(
        tmp_path, fato_transacao=[*normal_purchases, *anomalies.values()]
    )
    ranked_df = models.score_unusual_purchases(spark, folder, min_score=9)
    alerts = ranked_df.filter("alerta").orderBy("posicao").collect()
    assert {row.motivo: row.id_transacao for row in alerts} == {
        reason: record["id_transacao"] for reason, record in anomalies.items()
    }
    assert [row.posicao for row in alerts] == [1, 2, 3]
    assert alerts[0].pontuacao >= alerts[1].pontuacao >= alerts[2].pontuacao


def test_ranks_all_purchases_and_flags_configured_share(spark):
    folder = get_sample_folder("sf0.01")
    ranked_df = models.score_unusual_purchases(spark, folder, alert_share=0.002)
    ranks, alerts, scores = zip(
        *sorted(collect_rows(ranked_df["posicao", "alerta", "pontuacao"]))
    )
    num_purchases = read_warehouse(spark, folder).fact.filter("valor_brl > 0").count()
    num_flagged = math.ceil(num_purchases / 500)
    assert ranks == tuple(range(1, num_purchases + 1)) and list(scores) == sorted(
        scores, reverse=True
    )
    assert alerts == (True,) * num_flagged + (False,) * (num_purchases - num_flagged)


def test_forecast_training_includes_oldest_months(spark, tmp_path):
    days = [date(2022, 1, 1), date(2022, 2, 1), date(2022, 3, 1), date(2023, 12, 1)]

    def forecast_with_growth(growth):
        """Forecast card 0's spend when other cards grew by this monthly factor in early 2022.

        The other cards have no purchases after that period.
        """
        history = [
            purchase(
                3 * card + n,
                id_titular=card,
                id_data=n,
                valor_brl=400 * card * growth**n,
            )
            for card in range(1, 30)
            for n in range(3)
        ]
        facts = [
            *history,
            purchase(0, id_titular=0, id_data=3, valor_brl=Decimal(1000)),
        ]
        dates = [make_date_record(n, day) for n, day in enumerate(days)]
        folder = write_tables(
            tmp_path / str(growth), dim_data=dates, fato_transacao=facts
        )
        forecasts_df = forecast_card_spend(
            read_warehouse(spark, folder), date(2024, 1, 1), lags=1
        )
        return forecasts_df.filter("id_titular = 0").first().gasto_previsto

    assert forecast_with_growth(Decimal("0.5")) + 200 < forecast_with_growth(Decimal(1))


def test_every_purchase_gets_a_finite_score(spark, tmp_path):
    warehouse = read_warehouse(
        spark, write_tables(tmp_path, **generate_edge_case_tables(seed=4))
    )
    with force_large_scale_plans(spark):
        scores = collect_rows(
            compute_anomaly_scores(warehouse).select("id_transacao", "pontuacao")
        )
    assert (
        len(scores)
        == len(dict(scores))
        == warehouse.fact.filter(col("valor_brl") > 0).count()
    )
    assert all(0 <= score < math.inf for _, score in scores)


@pytest.mark.parametrize("size", ["empty", "one_purchase", "awkward"])
def test_models_handle_empty_minimal_and_edge_case_data(spark, tmp_path, size):
    minimal_tables = {
        "dim_data": [make_date_record(1, date(2024, 1, 1) - timedelta(days=1))],
        "dim_categoria": [{"id_categoria": 1, "nome_categoria": "Mercado"}],
        "dim_estabelecimento": [
            {"id_estabelecimento": n, "nome_estabelecimento": ""} for n in range(9)
        ],
        "fato_transacao": [purchase(n) for n in range(20)],
    }
    folder = write_tables(
        tmp_path,
        **{
            "empty": {},
            "one_purchase": minimal_tables,
            "awkward": generate_edge_case_tables(5),
        }[size],
    )
    merchants = collect_rows(models.classify_merchants(spark, folder))
    assert {row[2] for row in merchants} <= {row[1] for row in merchants}
    assert all(
        0 <= row.segmento < 6 for row in models.segment_cards(spark, folder).collect()
    )
    assert all(
        0 <= row.gasto_previsto < math.inf
        for row in models.forecast_card_spend(spark, folder).collect()
    )
    assert all(
        row.posicao > 0
        for row in models.score_unusual_purchases(spark, folder).collect()
    )
