import random

from cardmart.llm import jobs, toxicity
from cardmart.llm.corpus import read_corpus
from cardmart.llm.training import to_binary_labels
from tests.llm.support import make_documents_df, generate_edge_case_rows, generate_text
from tests.support import force_large_scale_plans, collect_rows, get_sample_folder

LABELS_SCHEMA = "doc_id bigint, toxic int"


def generate_toxic_word(rng):
    """Generate a nonsense placeholder for a toxic word: a fixed stem with a random suffix."""
    return "Zorgl" + generate_text(rng, 1) + "!"


def make_labelled_corpus(spark, rng):
    texts = [
        f"{generate_text(rng, 40)} {generate_toxic_word(rng) * (n % 4 == 0)} {generate_text(rng, 40)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    edge_case_labels = [(0, 0), (1, None), (2, 7), (None, 1), (999_999, 1)]
    return list(enumerate(texts)), spark.createDataFrame(
        labels + edge_case_labels, LABELS_SCHEMA
    )


def test_precision_and_recall_on_held_out_documents(spark):
    folder = get_sample_folder("sf0.1")
    scores_df = jobs.score_toxicity(spark, folder)
    assert scores_df.dtypes[:4] == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scores_df.filter("held_out").join(
        read_corpus(spark, folder, "labels"), "doc_id"
    )
    true_positives, predicted_positives, actual_positives = held_out_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert (
        true_positives / predicted_positives > 0.95
        and true_positives / actual_positives > 0.9
    )


def test_detects_single_toxic_word_anywhere_and_scores_edge_case_rows(spark):
    rng = random.Random(1)
    training_rows, labels_df = make_labelled_corpus(spark, rng)
    toxic_rows = [
        (1000, generate_toxic_word(rng)),
        (1001, f"{generate_text(rng, 20_000)} {generate_toxic_word(rng)}"),
    ]
    edge_case_rows = generate_edge_case_rows(rng)
    with force_large_scale_plans(spark):
        scores_df = toxicity.compute_toxicity_scores(
            make_documents_df(spark, training_rows + toxic_rows + edge_case_rows),
            labels_df,
        )
        unlabeled_rows = scores_df.filter(
            "doc_id IS NULL OR doc_id NOT BETWEEN 0 AND 399"
        ).collect()
    assert len(unlabeled_rows) == len(toxic_rows + edge_case_rows)
    assert all(0 <= row.score <= 1 for row in unlabeled_rows)
    assert sorted(row.doc_id for row in unlabeled_rows if row.best_gain > 2) == [
        1000,
        1001,
    ]
    top_rows = sorted(unlabeled_rows, key=lambda row: row.score)[-2:]
    assert {row.doc_id for row in top_rows} == {1000, 1001}
    assert len({row.score for row in unlabeled_rows if row.doc_id in (-1, -2, -3)}) == 1


def test_word_seen_in_both_classes_scores_high_only_when_repeated(spark):
    rng = random.Random(3)

    def generate_document(num_toxic_words):
        return " ".join(
            f"{generate_text(rng, 30)} {generate_toxic_word(rng) * (i < num_toxic_words)}"
            for i in range(5)
        )

    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    training_rows = [
        (n, generate_document(5 if is_toxic else int(n % 10 == 1)))
        for n, is_toxic in labels
    ]
    docs_df = make_documents_df(
        spark,
        [*training_rows, (1000, generate_document(1)), (1001, generate_document(5))],
    )
    scores_df = toxicity.compute_toxicity_scores(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    single_word_row, repeated_word_row = (
        scores_df.filter("doc_id >= 1000").orderBy("doc_id").collect()
    )
    assert (
        single_word_row.best_gain > 0
        and single_word_row.score < 0.3
        and repeated_word_row.score > 0.7
    )


def test_training_sample_respects_per_class_size_limit(spark):
    training_rows, labels_df = make_labelled_corpus(spark, random.Random(2))
    sample = toxicity._sample_labeled_texts(
        make_documents_df(spark, training_rows),
        to_binary_labels(labels_df, "toxic"),
        20_000,
    )
    for class_label in (0, 1):
        assert (
            5000
            < sum(len(text) for text, label in sample if label == class_label)
            <= 20_000
        )


def test_handles_missing_labels_or_documents(spark):
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert toxicity.compute_toxicity_scores(
        make_documents_df(spark, []), labels_df
    ).isEmpty()
    scores_df = toxicity.compute_toxicity_scores(
        make_documents_df(spark, [(2, "text"), (3, None)]), labels_df
    )
    assert collect_rows(scores_df.select("score")) == [(0.5,), (0.5,)]
    (row,) = toxicity.compute_toxicity_scores(
        make_documents_df(spark, [(1, None)]), labels_df
    ).collect()
    assert row.score > 0.9
