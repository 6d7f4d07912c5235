import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardmart.llm import near_dedup
from cardmart.llm.near_dedup import MinHash, drop_near_duplicates, near_duplicates
from cardmart.operators.joins import with_key_totals
from tests.llm.support import (
    deduplicate_by_id,
    make_documents_df,
    apply_random_edits,
    collect_doc_ids,
    generate_edge_case_rows,
    generate_text,
    generate_words,
)
from tests.support import force_large_scale_plans, counting_rows, collect_rows


def brute_force_near_dedup(rows):
    shingles = {}
    for doc_id, text in deduplicate_by_id(rows).items():
        words = text.lower().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingles[doc_id] = {tuple(words[i : i + 5]) for i in starts}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= 75 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n in shingles]


def test_clusters_match_brute_force_with_many_small_blocks(spark, monkeypatch):
    rng = random.Random(3)
    base = generate_words(rng, 100)
    passage = generate_words(rng, 60)
    long_text = generate_words(rng, 400)
    boundary_text = generate_words(rng, 45)
    texts = [
        *(apply_random_edits(rng, base, rng.randint(0, 8)) for _ in range(120)),
        *(passage + generate_words(rng, rng.randint(8, 14)) for _ in range(40)),
        *(long_text[i : i + 100] for i in range(0, 300, 10)),
        # Prefixes of 30 and 40 shingles and a suffix of 30: Jaccard exactly 0.75, and just below.
        *(boundary_text[:34], boundary_text[:44], boundary_text[11:]),
        *(
            ["Two", "WORDS"],
            ["two\n", "words"],
            ["ÉTÉ"],
            ["été"],
            ["a"] * 9,
            ["a"] * 5,
            ["a"] * 4,
        ),
    ]
    rng.shuffle(texts)
    rows = [*enumerate(map(" ".join, texts)), *generate_edge_case_rows(rng)]

    edge_counts = []
    original_join_blocks = near_dedup._join_blocks

    def spy_join_blocks(*args, **kwargs):
        edges_df = original_join_blocks(*args, **kwargs)
        edge_counts.append(edges_df.count())
        return edges_df

    monkeypatch.setattr(near_dedup, "_join_blocks", spy_join_blocks)
    with force_large_scale_plans(spark, 3):
        result_df = near_duplicates(
            make_documents_df(spark, rows), MinHash(block_bytes=10_000)
        )
    assert sorted(collect_rows(result_df)) == brute_force_near_dedup(rows)
    # Both passes produced edges, and neither enumerated all pairs in the large cluster.
    assert min(edge_counts) > 0 and sum(edge_counts) < 5 * len(rows)


def test_shared_passage_does_not_cause_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(4)
    passage = generate_words(rng, 64)
    # With 60 shared shingles, two texts match if they have at most 20 other shingles in total.
    suffix_lengths = [3, 17, 18, *(rng.randint(18, 30) for _ in range(300))]
    texts = (
        passage + [f"w{n}x{i}" for i in range(length)]
        for n, length in enumerate(suffix_lengths)
    )
    rows = list(enumerate(map(" ".join, texts)))

    doc_ids_by_pass = []
    original_join_blocks = near_dedup._join_blocks

    def spy_join_blocks(members_df, *args, **kwargs):
        doc_ids_by_pass.append(collect_doc_ids(members_df))
        return original_join_blocks(members_df, *args, **kwargs)

    monkeypatch.setattr(near_dedup, "_join_blocks", spy_join_blocks)
    result_df = near_duplicates(
        make_documents_df(spark, rows), MinHash(block_bytes=10_000)
    )
    assert sorted(collect_rows(result_df)) == brute_force_near_dedup(rows)
    assert collect_doc_ids(result_df.filter("NOT kept")) == [1]
    assert len(doc_ids_by_pass[0]) > 290 and set(doc_ids_by_pass[1]) <= {0, 1}


def test_block_is_replicated_once_to_each_slot(spark):
    blocks_df = spark.createDataFrame(
        [(1, 0, 10), (1, 0, 11), (1, 1, 12)], "side int, block int, doc_id int"
    )
    slots = [*((1, 0, tile) for tile in range(-50, 50)), (1, 1, 7)]
    with force_large_scale_plans(spark):
        replicated_rows = near_dedup._replicate_to_slots(
            blocks_df, spark.createDataFrame(slots, "side int, block int, tile long")
        ).collect()
    expected = [
        *((doc_id, tile) for doc_id in (10, 11) for tile in range(-50, 50)),
        (12, 7),
    ]
    assert sorted((row.doc_id, row.tile) for row in replicated_rows) == expected
    assert set(
        Counter(row.lane for row in replicated_rows if row.doc_id == 10).values()
    ) == {10}


def test_drop_near_duplicates_keeps_lowest_id_per_cluster_and_preserves_schema(spark):
    text = generate_text(random.Random(0), 80)
    rows = [
        (7, text),
        (3, text + " more"),
        (3, text + " more"),
        (None, text),
        (8, None),
        (9, None),
    ]
    docs_df = make_documents_df(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert (
        collect_doc_ids(deduped_df) == [3, 8, 9, None]
        and deduped_df.dtypes == docs_df.dtypes
    )


def test_match_threshold_is_derived_from_miss_rate():
    assert MinHash().match_threshold() == 71
    assert MinHash(miss_rate=0.5).match_threshold() == 96
    with pytest.raises(ValueError, match="enough of them"):
        MinHash(coordinates=4)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_signatures_are_shuffled_only_once_as_postings(spark):
    texts_df = spark.range(200).selectExpr(
        "id AS doc_id", "binary(concat('word', id)) AS text"
    )
    with force_large_scale_plans(spark, 2):
        with counting_rows(spark) as sketch_metrics:
            sketches_df = near_dedup._sketches(texts_df, MinHash())
        with counting_rows(spark) as posting_metrics:
            assert near_dedup._prefixes(sketches_df, MinHash()).isEmpty()
    assert (
        sketch_metrics["shuffled"] == 0
        and posting_metrics["shuffled"] // (200 * 128) == 1
    )


def test_hot_key_is_aggregated_without_shuffling_its_rows(spark):
    postings_df = spark.range(20_000).selectExpr(
        "id", "if(id < 1000, id div 2, -1) AS key"
    )
    with force_large_scale_plans(spark, 2), counting_rows(spark) as metrics:
        aggregations = {"n": count("*"), "head": F.min("id")}
        actual = collect_rows(with_key_totals(postings_df, ["key"], aggregations))
    cold_key_rows = [(n, n // 2, 2, n - n % 2) for n in range(1000)]
    assert sorted(actual) == cold_key_rows + [
        (n, -1, 19_000, 1000) for n in range(1000, 20_000)
    ]
    assert metrics["shuffled"] < 1200
