import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cardmart.llm.mixing import (
    MixtureConfig,
    mix_sources,
    solve_exponent,
    compute_source_weights,
)
from cardmart.session import materialize
from tests.llm.support import (
    make_documents_df,
    collect_doc_ids,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import force_large_scale_plans, collect_rows

SIZES = np.array([100.0, 1000.0, 10_000.0])
COUNTS = np.array([2.0, 1.0, 1.0])


def compute_expected_weights(config, budget=11_200):
    raw_weights = np.array([100, 100, 1000, 10_000]) ** solve_exponent(
        SIZES, COUNTS, budget, config
    )
    return raw_weights / raw_weights.sum()


def test_exponent_reaches_target_entropy_unless_capped_by_max_epochs():
    uncapped_weights = compute_expected_weights(
        MixtureConfig(target_entropy=1.5, max_epochs=100)
    )
    assert -(uncapped_weights * np.log2(uncapped_weights)).sum() == pytest.approx(1.5)
    capped_weights = compute_expected_weights(
        MixtureConfig(target_entropy=1.5, max_epochs=3)
    )
    assert 11_200 * capped_weights[0] / 100 == pytest.approx(3)
    assert compute_expected_weights(
        MixtureConfig(flattening=1, max_epochs=100)
    ) == pytest.approx([0.25] * 4, abs=1e-6)
    with pytest.raises(ValueError, match="more than 4.0 epochs"):
        compute_expected_weights(MixtureConfig(), budget=50_000)


def test_sources_fill_token_quotas_in_epoch_order(spark):
    rng = random.Random(7)
    sources = ["web"] * 600 + ["books"] * 100 + [None] * 20
    rows = [
        (n, generate_text(rng, rng.randint(1, 40)), "en", name)
        for n, name in enumerate(sources)
    ]
    docs_df = make_documents_df(spark, rows)
    config = MixtureConfig(max_epochs=3.5, block_tokens=200)
    with force_large_scale_plans(spark):
        mixed_rows = mix_sources(docs_df, config).collect()

    source_weights = compute_source_weights(docs_df, config).collect()
    assert sum(source.weight for source in source_weights) == pytest.approx(1)
    for source in source_weights:
        sampled_rows = [row for row in mixed_rows if row.source == source.source]
        assert abs(sum(row.n_tokens for row in sampled_rows) - source.quota) <= 20
        sample_counts, full_epochs = (
            Counter(row.doc_id for row in sampled_rows),
            source.quota // source.source_tokens,
        )
        source_doc_ids = [n for n, name in enumerate(sources) if name == source.source]
        assert {sample_counts[n] for n in source_doc_ids} == {
            full_epochs,
            full_epochs + 1,
        }
        epochs = [
            row.epoch for row in sorted(sampled_rows, key=lambda row: row.position)
        ]
        assert epochs == sorted(epochs)
    assert max(row.epoch for row in mixed_rows) == 3

    repartitioned_df = mix_sources(docs_df.repartition(5), config).select(
        "doc_id", "epoch", "position"
    )
    assert sorted(collect_rows(repartitioned_df)) == sorted(
        (row.doc_id, row.epoch, row.position) for row in mixed_rows
    )


def test_single_source_edge_case_rows_are_sampled_once(spark):
    docs_df = make_documents_df(
        spark, generate_edge_case_rows(random.Random(0))
    ).withColumn("Epoch", lit("theirs"))
    mixed_df = mix_sources(docs_df)
    assert mixed_df.columns == [
        *docs_df.columns[:-1],
        "epoch",
        "n_tokens",
        "weight",
        "position",
    ]
    assert collect_doc_ids(mixed_df) == [-6, -5, -4, None]


def test_unselected_text_column_is_pruned_before_shuffle(spark):
    rng = random.Random(8)
    docs_df = materialize(
        make_documents_df(spark, [(n, generate_text(rng, 20)) for n in range(20)]),
        "docs",
    )

    def get_shuffled_columns(df):
        plan = df._sc._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        return " ".join(re.findall(r"\) Exchange\nInput .*", plan))

    with force_large_scale_plans(spark):
        mixed_df = mix_sources(docs_df)
        assert "own_1#" in get_shuffled_columns(mixed_df)
        assert not re.search(
            "own_1#|text#", get_shuffled_columns(mixed_df.select("doc_id", "epoch"))
        )


def test_handles_empty_input(spark):
    assert mix_sources(make_documents_df(spark, [])).isEmpty()
