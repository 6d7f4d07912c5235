import random
from itertools import combinations

import pytest

from cardmart.llm.decontamination import (
    SeedFamily,
    find_benchmark_overlaps,
    flag_contamination,
    drop_contaminated,
)
from tests.llm.support import (
    make_documents_df,
    collect_doc_ids,
    generate_edge_case_rows,
    generate_text,
)
from tests.support import force_large_scale_plans, sort_rows, collect_rows

BENCHMARK_ITEM = [f"w{n}" for n in range(30)]
SHORT_BENCHMARK_ITEM = "how many legs has a spider got in all"


@pytest.fixture
def benchmark(spark):
    items = [(1, " ".join(BENCHMARK_ITEM))] * 2 + [
        (2, SHORT_BENCHMARK_ITEM),
        (3, "too short"),
        (4, None),
        (5, ""),
    ]
    null_id_item = (None, " ".join(f"u{n}" for n in range(13)))
    return spark.createDataFrame([*items, null_id_item], "item_id bigint, text string")


def test_matches_tolerate_at_most_two_substitutions_at_any_position(spark, benchmark):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    excerpts = (
        " ".join(
            "other" if i in positions else word
            for i, word in enumerate(BENCHMARK_ITEM[5:18])
        )
        for positions in substitutions
    )
    rows = [
        (n, "so " * (n % 3) + text + " on" * (n % 2)) for n, text in enumerate(excerpts)
    ]
    with force_large_scale_plans(spark):
        actual = sorted(
            collect_rows(flag_contamination(make_documents_df(spark, rows), benchmark))
        )
    assert [row[1:3] for row in actual] == [
        (True, [1]) if len(positions) <= 2 else (False, [])
        for positions in substitutions
    ]


def test_locates_overlap_ignoring_case_and_punctuation(spark, benchmark):
    text = (
        "Three words before “"
        + ", ".join(BENCHMARK_ITEM[4:24]).upper()
        + "”, and after."
    )
    overlaps_df = find_benchmark_overlaps(
        make_documents_df(spark, [(9, text)]), benchmark
    )
    assert collect_rows(overlaps_df) == [(9, 1, 3, 23, 4)]


def test_checks_full_text_of_each_row_independently(spark, benchmark):
    rng = random.Random(5)
    clean_rows = [
        *generate_edge_case_rows(rng),
        (1, "too short"),
        (2, SHORT_BENCHMARK_ITEM.replace("spider", "crab")),
    ]
    contaminated_rows = [
        (2, SHORT_BENCHMARK_ITEM + "?"),
        (None, SHORT_BENCHMARK_ITEM),
        (
            3,
            generate_text(rng, 50_000)
            + " "
            + " ".join(BENCHMARK_ITEM)
            + " "
            + SHORT_BENCHMARK_ITEM,
        ),
        (4, " ".join(f"u{n}" for n in range(13))),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)
    actual = sort_rows(collect_rows(flag_contamination(docs_df, benchmark)))
    assert len(actual) == len(clean_rows + contaminated_rows)
    assert [(row[0], row[2]) for row in actual if row[1]] == [
        (2, [2]),
        (3, [1, 2]),
        (4, []),
        (None, [2]),
    ]
    clean_df = drop_contaminated(docs_df, benchmark)
    assert (
        collect_doc_ids(clean_df)
        == collect_doc_ids(make_documents_df(spark, clean_rows))
        and clean_df.dtypes == docs_df.dtypes
    )


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        SeedFamily(masks=("111111",))


def test_handles_empty_inputs(spark, benchmark):
    assert flag_contamination(make_documents_df(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [(1, SHORT_BENCHMARK_ITEM)]), benchmark.limit(0)
        ).count()
        == 1
    )
