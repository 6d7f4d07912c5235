import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from cardmart.llm.induced_sorting import COMMON, POSITION, sort_suffixes
from cardmart.llm.spill import SpillStorage, PriorityQueue
from cardmart.llm.suffix_dedup import ShardingConfig, remove_repeated_bytes
from tests.llm.support import (
    deduplicate_by_id,
    make_documents_df,
    apply_random_edits,
    generate_edge_case_rows,
    generate_text,
    positions_to_spans,
    generate_words,
)
from tests.support import force_large_scale_plans, collect_rows


def test_priority_queue_is_ordered_and_stable_when_spilling(tmp_path):
    rng = np.random.default_rng(0)
    queue = PriorityQueue(SpillStorage(str(tmp_path), array_bytes=64, block_rows=7))
    expected = []
    for batch_index in range(200):
        rows = np.column_stack([rng.integers(0, 20, 9), 9 * batch_index + np.arange(9)])
        queue.push(rows)
        expected = sorted(expected + rows.tolist())
        assert queue.peek(4)[:4].tolist() == expected[:4]
        queue.drop(4)
        del expected[:4]
    assert np.concatenate(list(queue.drain())).tolist() == expected
    assert not queue and not os.listdir(tmp_path)


@pytest.mark.parametrize("seed", range(40))
def test_suffix_and_lcp_arrays_match_naive_sort(tmp_path, seed):
    rng = random.Random(seed)
    base = rng.choices(range(1, rng.choice([2, 3, 5, 300])), k=rng.randint(1, 90))
    text = [
        *base,
        *base[: rng.randrange(len(base))],
        *base[rng.randrange(len(base)) :],
        0,
    ]
    max_lcp = rng.randint(1, 50)
    storage = SpillStorage(str(tmp_path), 64, rng.randint(1, 30))
    rows = np.concatenate(
        list(sort_suffixes(np.array(text, np.uint16), max_lcp, storage))
    )

    expected_order = sorted(range(len(text) - 1), key=lambda i: text[i:], reverse=True)
    common_prefixes = (
        os.path.commonprefix([text[a:], text[b:]])
        for a, b in zip(expected_order, expected_order[1:])
    )
    assert rows[:, POSITION].tolist() == expected_order
    assert rows[:, COMMON].tolist() == [
        0,
        *(min(len(prefix), max_lcp) for prefix in common_prefixes),
    ]


def test_external_sort_peak_memory_is_below_output_size(tmp_path):
    half = np.random.default_rng(0).integers(1, 5, 100_000, np.uint16)
    text = np.concatenate([half, half, np.zeros(1, np.uint16)])
    tracemalloc.start()
    try:
        blocks = sort_suffixes(text, 400, SpillStorage(str(tmp_path), 1 << 14, 1 << 9))
        output_bytes, num_repeats = sum(
            np.array([b.nbytes, (b[:, COMMON] == 400).sum()]) for b in blocks
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert num_repeats == len(half) - 399 and peak_bytes < output_bytes


def brute_force_suffix_dedup(rows, width):
    texts = deduplicate_by_id(rows)
    window_hashes = {
        doc_id: [hash(text[i : i + width]) for i in range(len(text) - width + 1)]
        for doc_id, text in texts.items()
    }
    counts = Counter(
        window_hash
        for doc_hashes in window_hashes.values()
        for window_hash in doc_hashes
    )
    result = []
    for doc_id, text in texts.items():
        start_spans = positions_to_spans(
            {
                i
                for i, window_hash in enumerate(window_hashes[doc_id])
                if counts[window_hash] > 1
            }
        )
        removed_positions = {
            i for start, end in start_spans for i in range(start, end + width - 1)
        }
        remaining_bytes = bytes(
            byte for i, byte in enumerate(text) if i not in removed_positions
        )
        result.append(
            (doc_id, len(text), positions_to_spans(removed_positions), remaining_bytes)
        )
    return result


@pytest.mark.parametrize("width, anchor_bytes", [(400, 1 << 20), (50, 300)])
def test_repeated_bytes_match_brute_force(spark, tmp_path, width, anchor_bytes):
    rng = random.Random(width)
    base, passage, boundary_text, split_text = generate_words(rng, 400, "pt"), *(
        generate_text(rng, 200) for _ in range(3)
    )
    texts = [
        *(" ".join(apply_random_edits(rng, base, 6)) for _ in range(5)),
        *(generate_text(rng, 70) + passage + generate_text(rng, 70) for _ in range(25)),
        *(f"{delimiter}{boundary_text[:width]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{boundary_text[1 - width:]}{delimiter}" for delimiter in "34"),
        # Matches must not span documents: two adjacent parts do not duplicate the full text.
        *(
            split_text[: width - 1],
            split_text[width - 1 : width + 9],
            split_text[: width + 9],
        ),
        *(
            "x" * width,
            "y" * (width + 1),
            "é-" * 4000,
            generate_text(rng, 90, "fi") * 2,
        ),
    ]
    rows = [*enumerate(texts), *generate_edge_case_rows(rng)]
    config = ShardingConfig(
        anchor_bytes=anchor_bytes, disk=SpillStorage(str(tmp_path), 4096, 512)
    )
    with force_large_scale_plans(spark, 3):
        result_df = remove_repeated_bytes(make_documents_df(spark, rows), width, config)
        assert sorted(collect_rows(result_df)) == brute_force_suffix_dedup(rows, width)


def test_handles_empty_input(spark):
    assert remove_repeated_bytes(make_documents_df(spark, [])).isEmpty()
