import random

import pyarrow as pa
import pytest

from cardmart.llm import substring_dedup
from cardmart.llm.arrays import hash_split_words
from cardmart.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    deduplicate_by_id,
    make_documents_df,
    apply_random_edits,
    generate_edge_case_rows,
    positions_to_spans,
    generate_words,
)
from tests.support import (
    force_large_scale_plans,
    counting_rows,
    losing_shuffle_output,
    collect_rows,
)


def brute_force_substring_dedup(rows, width):
    seen_windows, result = set(), []
    for doc_id, text in deduplicate_by_id(rows).items():
        words = text.split()
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed_positions = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen_windows
            for offset in range(width)
        }
        seen_windows.update(windows)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        result.append(
            (doc_id, len(words), positions_to_spans(removed_positions), remaining_words)
        )
    return result


@pytest.mark.parametrize("width", [13, 4])
def test_repeated_passages_match_brute_force(spark, width):
    rng = random.Random(width)
    base = generate_words(rng, 300)
    texts = [
        *(apply_random_edits(rng, base, 25) for _ in range(6)),
        # Excerpts near the minimum match length, at every block alignment.
        *(
            generate_words(rng, rng.randint(0, 9))
            + base[i : i + width + rng.randint(-1, 1)]
            for i in range(0, 280, 3)
        ),
        *(rng.choices("ab", k=rng.randint(1, 60)) for _ in range(60)),
        # A hot key: one window that is far too frequent for a lookup.
        *(
            ["la"] * 9000 + generate_words(rng, 20) + ["la"] * (width - 1)
            for _ in range(3)
        ),
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(rng.choice([" ", "\n\t"]).join(text) for text in texts),
        *generate_edge_case_rows(rng),
    ]
    with force_large_scale_plans(spark, 5), losing_shuffle_output(spark):
        actual = sorted(
            collect_rows(
                remove_repeated_passages(make_documents_df(spark, rows), width)
            )
        )
    assert [
        (*row[:3], row[3].encode().split()) for row in actual
    ] == brute_force_substring_dedup(rows, width)


def test_remaining_text_preserves_case_and_whitespace(spark):
    rows = [(1, "a b c a b c"), (2, "  x\ta b\nc  y\n\nA b c\n")]
    assert sorted(
        collect_rows(remove_repeated_passages(make_documents_df(spark, rows), 3))
    ) == [
        (1, 6, [], "a b c a b c"),
        (2, 8, [(1, 4)], "  x\ty\n\nA b c\n"),
    ]


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()


def test_does_not_shuffle_one_row_per_repeated_word(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_WINDOWS_PER_BUCKET", 5000)
    rng = random.Random(0)
    rows = list(enumerate([" ".join(generate_words(rng, 2000)) for _ in range(25)] * 2))
    with force_large_scale_plans(spark, 2), counting_rows(spark) as metrics:
        actual = sorted(
            collect_rows(remove_repeated_passages(make_documents_df(spark, rows)))
        )
    assert [
        (*row[:3], row[3].encode().split()) for row in actual
    ] == brute_force_substring_dedup(rows, 13)
    assert metrics["shuffled"] < 5000


def test_word_hashes_are_consistent_and_collision_free_across_lengths():
    base_words = [char * length for length in range(1, 20) for char in (b"a", b"\0")]
    mutated_words = [
        word[:i] + b"\x1c" + word[i + 1 :]
        for word in base_words
        for i in range(len(word))
    ]
    texts = [
        b" ".join(base_words + mutated_words),
        b"",
        b"\x0b\r",
        b"\t\x0c".join(mutated_words + base_words),
        b"a",
    ]
    hashes, counts = hash_split_words(pa.array(texts))
    words = [word for text in texts for word in text.split()]
    assert list(counts) == [len(text.split()) for text in texts]
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
