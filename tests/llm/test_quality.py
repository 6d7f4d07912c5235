import random

from pyspark.sql.functions import expr

from cardmart.llm import jobs
from cardmart.llm.corpus import read_corpus
from cardmart.llm.quality import (
    CoTrainingConfig,
    apply_model,
    co_train,
    extract_features,
    quality_scores,
)
from cardmart.session import materialize
from tests.llm.support import make_documents_df, generate_edge_case_rows, generate_words
from tests.support import force_large_scale_plans, collect_rows, get_sample_folder

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_accuracy_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.01")
    held_out_df = jobs.score_quality(spark, folder).filter("held_out")
    accuracy, *mean_squared_errors = (
        held_out_df.join(read_corpus(spark, folder, "labels"), "doc_id")
        .selectExpr(
            "avg(int(predicted = quality))",
            *(
                f"avg(pow({prefix}score - quality, 2))"
                for prefix in ("", "content_", "metadata_")
            ),
        )
        .first()
    )
    assert accuracy > 0.97 and max(mean_squared_errors) < 0.03


def test_co_training_generalizes_content_view_to_unlabeled_vocabulary(spark):
    rng = random.Random(9)

    def generate_page(doc_id):
        # The spam is synthetic. Only the first vocabulary appears in labeled pages.
        spam_words = (
            ["CHEAP", "PILLS", "WINNER"]
            if doc_id < 40
            else ["CASINO", "BONUX", "JACKPOT"]
        )
        clean_text = (
            " ".join(generate_words(rng, 50, "en" if doc_id < 40 else "fi")) + "."
        )
        return (
            "\n".join(rng.choices(spam_words, k=50)) if doc_id % 5 < 2 else clean_text
        )

    label = expr("if(doc_id < 40, int(doc_id % 5 >= 2), NULL)")
    features_df = extract_features(
        make_documents_df(spark, [(n, generate_page(n)) for n in range(400)])
    )
    training_df = materialize(features_df.withColumn("label", label), "views")

    def compute_content_mae(model):
        scores_df = apply_model(training_df.filter("label IS NULL"), model)
        return scores_df.selectExpr(
            "avg(abs(content_score - int(doc_id % 5 >= 2)))"
        ).first()[0]

    baseline_model = co_train(training_df, CoTrainingConfig(exchanges=0))
    co_trained_model = co_train(
        training_df, CoTrainingConfig(exchanges=2, handed_rows=50)
    )
    assert (
        baseline_model.pseudo_labels["content"] == 0
        and co_trained_model.pseudo_labels["content"] == 100
    )
    assert (
        compute_content_mae(co_trained_model)
        < 0.05
        < compute_content_mae(baseline_model)
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*generate_edge_case_rows(random.Random(0)), (1, "x", "en", "web", -5)]
    labels = [
        (-1, 0),
        (-2, 0),
        (-4, 1),
        (-5, 1),
        (-5, 0),
        (-6, None),
        (None, 1),
        (77, 0),
    ]
    with force_large_scale_plans(spark):
        scores_df = quality_scores(
            make_documents_df(spark, rows), spark.createDataFrame(labels, LABELS_SCHEMA)
        )
    actual = collect_rows(scores_df)
    assert len(actual) == len(rows) and all(
        0 <= score <= 1 for row in actual for score in row[1:]
    )
    assert len({round(row[1], 9) for row in actual if row[0] == -5}) == 1


def test_handles_missing_labels_or_documents(spark):
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert quality_scores(make_documents_df(spark, []), labels_df).isEmpty()
    assert collect_rows(
        quality_scores(make_documents_df(spark, [(2, "text")]), labels_df)
    ) == [(2, 0.5, 0.5, 0.5)]
    assert (
        quality_scores(make_documents_df(spark, [(1, None)]), labels_df).first().score
        > 0.9
    )
