"""External-memory induced suffix sorting (SA-IS) with longest common prefix (LCP) lengths.

Based on Nong, Zhang and Chan (2009) and Bingmann, Fischer and Osipov, "Inducing suffix and LCP
arrays in external memory" (2013). A suffix is L-type if it is greater than the next suffix and
S-type if it is smaller. An LMS (leftmost S-type) suffix is an S-type suffix preceded by an L-type
one. Sorted LMS suffixes induce the order of the L-type suffixes in an ascending pass, which then
induce the order of the S-type suffixes in a descending pass. The LMS suffixes are sorted
recursively, using a reduced text in which each LMS substring is replaced by its rank.

Suffixes pass through disk-backed priority queues as (key, position, LCP) tuples, and the suffix
array is streamed rather than materialized. Text-sized arrays are written once, sequentially, and
memory-mapped when large. Only a few blocks of tuples and a few integers per distinct symbol are
held in memory.
"""

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np

from cardmart.llm.arrays import group_indices_and_positions, find_run_starts
from cardmart.llm.spill import SpillStorage, PriorityQueue, stable_argsort

KEY, POSITION, COMMON = range(3)


def sort_suffixes(
    text: np.ndarray, max_lcp: int, storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Yield blocks of tuples for all suffixes except the sentinel, in descending order.

    The text must consist of positive integers followed by a 0 sentinel. ``COMMON`` holds each
    suffix's LCP with the previous suffix in the output, capped at ``max_lcp``.
    """
    lms_positions = storage.keep(_find_lms_positions(text, storage))
    seeds = [_build_suffix_tuples(text, 0, lms_positions[-1:], 0)]
    if len(lms_positions) > 1:
        reduced = sort_suffixes(
            _rank_lms_substrings(text, lms_positions, storage), max_lcp, storage
        )
        seeds = chain(
            seeds,
            _restore_lms_suffixes(
                text, lms_positions, _reverse_blocks(reduced, storage), max_lcp
            ),
        )
    return _induced_sort(text, seeds, max_lcp, storage)


def _build_suffix_tuples(
    text: np.ndarray, keys, positions: np.ndarray, lcp
) -> np.ndarray:
    rows = np.empty((len(positions), 3), np.int32 if len(text) < 1 << 29 else np.int64)
    rows[:, KEY], rows[:, POSITION], rows[:, COMMON] = keys, positions, lcp
    return rows


def _find_lms_positions(
    text: np.ndarray, storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Yield blocks of LMS positions in text order, ending with the sentinel position."""
    run_starts = np.zeros(0, np.int64)
    is_increase = np.zeros(0, bool)
    for start in range(0, len(text), storage.block_rows):
        block = text[start : start + storage.block_rows + 1]
        changes = np.flatnonzero(block[1:] != block[:-1])
        run_starts = np.append(run_starts[-1:], start + changes + 1)
        is_increase = np.append(is_increase[-1:], block[changes + 1] > block[changes])
        yield run_starts[:-1][~is_increase[:-1] & is_increase[1:]]
    yield np.array([len(text) - 1])


def _rank_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, storage: SpillStorage
) -> np.ndarray:
    """Return the reduced text, which holds the dense rank of each LMS substring.

    Inducing from unsorted LMS positions is enough to sort all suffixes up to their next LMS
    position.
    """
    seeds = (
        _build_suffix_tuples(text, 0, block, 0)
        for block in storage.blocks(lms_positions)
    )
    rank_queue = PriorityQueue(storage)
    prev_idx, num_distinct = np.array([len(lms_positions) - 1]), 0
    for rows in _induced_sort(text, seeds, 0, storage):
        s_positions = rows[rows[:, KEY] & 1 == 0, POSITION]
        block_lms = s_positions[text.take(s_positions - 1) > text.take(s_positions)]
        if not len(block_lms):
            continue
        lms_idx = np.append(prev_idx, lms_positions.searchsorted(block_lms))
        starts = lms_positions[lms_idx]
        lengths = lms_positions.take(lms_idx + 1, mode="clip") - starts + 1
        limits = np.where(lengths[1:] == lengths[:-1], lengths[1:], 0)
        is_new = _match_lengths(text, starts[1:], starts[:-1], limits) < lengths[1:]
        desc_ranks = num_distinct + np.cumsum(is_new)
        rank_queue.push(np.column_stack([lms_idx[1:], desc_ranks]).astype(rows.dtype))
        prev_idx, num_distinct = lms_idx[-1:], int(desc_ranks[-1])
    ranks = (num_distinct + 1 - ranked[:, 1] for ranked in rank_queue.drain())
    return storage.keep(chain(ranks, [np.zeros(1, rows.dtype)]))


def _restore_lms_suffixes(
    text: np.ndarray,
    lms_positions: np.ndarray,
    reduced: Iterable[np.ndarray],
    max_lcp: int,
) -> Iterator[np.ndarray]:
    """Map sorted suffixes of the reduced text back to positions and LCPs in the original text."""
    last_position = lms_positions[-1:]
    for rows in reduced:
        positions = lms_positions[rows[:, POSITION]]
        min_lcp = lms_positions[rows[:, POSITION] + rows[:, COMMON]] - positions
        prev_positions = np.append(last_position, positions[:-1])
        lcp = min_lcp + _match_lengths(
            text, positions + min_lcp, prev_positions + min_lcp, max_lcp - min_lcp
        )
        yield _build_suffix_tuples(text, 0, positions, lcp)
        last_position = positions[-1:]


def _induced_sort(
    text: np.ndarray,
    lms_suffixes: Iterable[np.ndarray],
    max_lcp: int,
    storage: SpillStorage,
) -> Iterator[np.ndarray]:
    ascending = _induction_pass(text, lms_suffixes, 1, max_lcp, storage)
    l_suffixes = (rows.compress(rows[:, KEY] & 1 == 0, axis=0) for rows in ascending)
    return _induction_pass(
        text, _reverse_blocks(l_suffixes, storage), -1, max_lcp, storage
    )


def _reverse_blocks(
    blocks: Iterable[np.ndarray], storage: SpillStorage
) -> Iterator[np.ndarray]:
    """Yield tuples in reverse order, shifting LCPs so that each refers to its new predecessor."""
    carry_lcp = 0
    for block in storage.blocks(storage.keep(blocks)[::-1]):
        rows = block.copy()
        rows[0, COMMON], rows[1:, COMMON] = carry_lcp, block[:-1, COMMON]
        carry_lcp = block[-1, COMMON]
        yield rows


def _induction_pass(
    text: np.ndarray,
    seeds: Iterable[np.ndarray],
    direction: int,
    max_lcp: int,
    storage: SpillStorage,
) -> Iterator[np.ndarray]:
    """Pop suffixes in order, pushing their predecessors in the text if those sort later.

    A run of equal symbols is pushed all at once, so a key encodes a symbol and its repetition
    count, with shorter runs first. Induced suffixes have even keys. Seeds have an odd key that
    comes last in their symbol's bucket. LCPs are not computed when ``max_lcp`` is 0.
    """
    bucket_widths = 2 * _max_run_lengths(text, storage)
    seed_keys = np.cumsum(bucket_widths[::direction])[::direction] - 1
    bucket_starts = seed_keys + 1 - bucket_widths

    queue = PriorityQueue(storage)
    for rows in seeds:
        rows[:, KEY] = seed_keys.take(text.take(rows[:, POSITION]))
        queue.push(rows)

    lcp_tracker = (
        _LcpTracker(text, max_lcp, bucket_widths.sum() // 2) if max_lcp else None
    )
    batch_size = storage.block_rows
    while queue:
        rows = queue.peek(batch_size)
        keys = bucket_starts.take(text.take(rows[:, POSITION] - 1))
        sources = np.flatnonzero((keys > rows[:, KEY]) & (rows[:, POSITION] > 0))
        # Tuples can be popped in one batch as long as no newly induced tuple sorts before them.
        if len(sources):
            rows = rows[: rows[:, KEY].searchsorted(keys[sources].min(), "right")]
            sources = sources[: sources.searchsorted(len(rows))]
        queue.drop(len(rows))
        batch_size = min(storage.block_rows, batch_size // 2 + len(rows))

        run_idx, run_offsets = group_indices_and_positions(
            _run_lengths(text, rows[:, POSITION].take(sources) - 1)
        )
        keys = keys.take(sources).take(run_idx) + 2 * run_offsets
        order = stable_argsort(keys)
        sources = sources.take(run_idx[order])
        keys = keys[order]
        repetitions = run_offsets[order] + 1
        lcp = 0
        if lcp_tracker:
            lcp = np.minimum(
                repetitions + lcp_tracker.advance(rows, sources, keys >> 1), max_lcp
            )
        positions = rows[:, POSITION].take(sources) - repetitions
        queue.push_sorted(_build_suffix_tuples(text, keys, positions, lcp))
        yield rows


def _max_run_lengths(text: np.ndarray, storage: SpillStorage) -> np.ndarray:
    max_lengths = np.ones(int(text.max()) + 1, np.int64)
    run_start = 0
    for start in range(0, len(text), storage.block_rows):
        block = text[start : start + storage.block_rows + 1]
        ends = start + np.flatnonzero(block[1:] != block[:-1]) + 1
        lengths = np.diff(ends, prepend=run_start)
        np.maximum.at(max_lengths, text[ends[lengths > 1] - 1], lengths[lengths > 1])
        run_start = ends.max(initial=run_start)
    return max_lengths


def _run_lengths(text: np.ndarray, end_positions: np.ndarray) -> np.ndarray:
    """Return the length of the run of equal symbols ending at each position."""
    limits = end_positions * (text.take(end_positions) == text.take(end_positions - 1))
    return 1 + _match_lengths(
        text, end_positions, end_positions - 1, limits, direction=-1
    )


class _LcpTracker:
    """Track LCP values during an induction pass.

    The LCP of two suffixes induced consecutively under one key is their run length plus the LCP of
    their source suffixes, which is the minimum LCP popped between the two sources. Earlier batches
    are summarized in a monotonic stack of the minimum since each rank, bounded by ``max_lcp``.
    """

    def __init__(self, text: np.ndarray, max_lcp: int, num_slots: int):
        self._text, self._cap = text, max_lcp
        self._popped = 0
        self._last = _build_suffix_tuples(text, -1, np.array([len(text) - 1]), 0)
        self._last_source = np.full(num_slots, -1)
        self._step_ranks = self._step_values = np.zeros(0, np.int64)

    def advance(
        self, rows: np.ndarray, sources: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Finalize popped rows and return each source's LCP with its slot's previous source."""
        lcp = self._settle(rows)
        slot_starts = find_run_starts(slots)
        range_starts = np.append(0, sources[:-1] + 1)[: len(sources)]
        range_starts[slot_starts] = 0
        min_lcp = _range_min_query(lcp, range_starts, sources)

        stack_idx = self._step_ranks.searchsorted(
            self._last_source[slots[slot_starts]], "right"
        )
        min_lcp[slot_starts] = np.minimum(
            min_lcp[slot_starts], np.append(self._step_values, self._cap)[stack_idx]
        )
        np.maximum.at(self._last_source, slots, self._popped + sources)

        reverse_cummin = np.minimum.accumulate(lcp[::-1])
        push_idx = len(rows) - 1 - find_run_starts(reverse_cummin)[::-1]
        num_retained = self._step_values.searchsorted(reverse_cummin[-1])
        self._step_ranks = np.concatenate(
            [self._step_ranks[:num_retained], self._popped + push_idx]
        )
        self._step_values = np.concatenate(
            [self._step_values[:num_retained], lcp[push_idx]]
        )
        self._popped += len(rows)
        return min_lcp

    def _settle(self, rows: np.ndarray) -> np.ndarray:
        """Recompute LCPs at key boundaries in place and return a copy of the LCP column.

        Induced LCPs are only valid within one key, so suffixes with different keys but the same
        first symbol are compared directly.
        """
        prev_rows = np.concatenate([self._last, rows[:-1]])
        boundaries = np.flatnonzero(rows[:, KEY] != prev_rows[:, KEY])
        positions = rows[boundaries, POSITION]
        prev_positions = prev_rows[boundaries, POSITION]
        limits = self._cap * (
            self._text.take(positions) == self._text.take(prev_positions)
        )
        rows[boundaries, COMMON] = _match_lengths(
            self._text, positions, prev_positions, limits
        )
        self._last = rows[-1:].copy()
        return rows[:, COMMON].copy()


def _range_min_query(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each inclusive range using a sparse table."""
    levels = np.frexp(ends - starts + 1)[1] - 1
    table = np.empty((levels.max(initial=0) + 1, len(values)), values.dtype)
    table[0] = values
    for level in range(1, len(table)):
        half = 1 << level - 1
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    row_offsets = levels * len(values)
    return np.minimum(
        table.take(row_offsets + starts),
        table.take(row_offsets + ends + 1 - (1 << levels)),
    )


def _match_lengths(
    text: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    limits: np.ndarray,
    direction: int = 1,
) -> np.ndarray:
    """Count consecutive matching symbols from each pair of positions, up to the pair's limit."""
    lengths = np.zeros(len(left), np.int64)
    active, width = np.flatnonzero(limits > 0), 4
    while len(active):
        offsets = direction * (lengths[active[0]] + np.arange(width))
        mismatches = np.ones((len(active), width + 1), bool)
        mismatches[:, :-1] = text.take(
            left[active, None] + offsets, mode="clip"
        ) != text.take(right[active, None] + offsets, mode="clip")
        num_matched = mismatches.argmax(axis=1)
        lengths[active] += num_matched
        active = active[(num_matched == width) & (lengths[active] < limits[active])]
        width = min(2 * width, 32)
    return np.minimum(lengths, limits)
