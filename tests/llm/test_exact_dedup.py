import hashlib
import random
from collections import Counter, defaultdict

import pytest

from cardmart.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_heavy_hitters,
)
from tests.llm.support import (
    deduplicate_by_id,
    make_documents_df,
    collect_doc_ids,
    generate_edge_case_rows,
)
from tests.support import force_large_scale_plans, get_query_plan, collect_rows


def make_corpus():
    rng = random.Random(6)
    base_texts = ["hot", "hot", "hot", "a b", "ab", "é😀", *map(str, range(4))]
    whitespace_variants = (
        "".join(
            char + rng.choice(["", "", " ", "\x0b\n"])
            for char in rng.choice(base_texts)
        )
        for _ in range(300)
    )
    return [
        *enumerate(whitespace_variants),
        (300, "alone"),
        *generate_edge_case_rows(rng),
    ]


def brute_force_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in deduplicate_by_id(rows).items():
        groups[hashlib.sha256(b"".join(text.split())).hexdigest()].append(
            (-len(text.decode()), doc_id)
        )
    return sorted(
        (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
        for digest, group in groups.items()
        for _, doc_id in group
    )


@pytest.mark.parametrize("counters", [3, 1000])
def test_duplicate_groups_are_independent_of_heavy_hitter_detection(spark, counters):
    with force_large_scale_plans(spark):
        actual = sorted(
            collect_rows(
                exact_duplicates(make_documents_df(spark, make_corpus()), counters)
            )
        )
    assert actual == brute_force_exact_dedup(make_corpus())


def test_drop_exact_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    docs_df = make_documents_df(
        spark, [*make_corpus(), (None, "nobody has this"), (None, "nobody  has this")]
    )
    with force_large_scale_plans(spark):
        deduped_df = drop_exact_duplicates(docs_df, counters=3)
        plan = get_query_plan(deduped_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_doc_ids(deduped_df) == [
        *(row[0] for row in brute_force_exact_dedup(make_corpus()) if row[3]),
        None,
    ]
    # Duplicates of heavy hitters are filtered out before the documents are shuffled.
    assert plan.index("hashpartitioning(text_sha256") < plan.index("BroadcastHashJoin")


def test_heavy_hitter_summary_is_bounded_and_contains_all_frequent_values(spark):
    rng = random.Random(0)
    values = sorted(str(int(rng.paretovariate(0.7))) for _ in range(3000))
    actual = collect_rows(
        find_heavy_hitters(spark.createDataFrame(values, "string"), counters=20)
    )
    frequent = {
        (value,) for value, n in Counter(values).items() if n > len(values) / 21
    }
    assert len(frequent) > 2 and frequent <= set(actual) and len(actual) <= 20


def test_handles_empty_input(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        exact_duplicates(empty_df).isEmpty()
        and drop_exact_duplicates(empty_df).isEmpty()
    )
