"""Arrays and a priority queue that spill to disk when they exceed their memory budget."""

import tempfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np

_RUNS_PER_MERGE = 6


@dataclass(frozen=True)
class SpillStorage:
    """Spills arrays larger than ``array_bytes`` to ``folder``; without a folder, all stay in memory.

    Spill files are anonymous, so they are deleted when their arrays are released or the task dies.
    ``block_rows`` is the number of rows processed at a time.
    """

    folder: str | None = None
    array_bytes: int = 1 << 24
    block_rows: int = 1 << 15

    def keep(self, blocks: Iterable[np.ndarray]) -> np.ndarray:
        """Concatenate blocks of rows into an in-memory array, or a read-only memory map if spilled."""
        blocks = iter(blocks)
        buffered = []
        total_bytes = 0
        for block in blocks:
            buffered.append(block)
            total_bytes += block.nbytes
            if self.folder and total_bytes > self.array_bytes:
                with tempfile.TemporaryFile(dir=self.folder) as file:
                    for part in chain(buffered, blocks):
                        file.write(part.tobytes())
                    file.flush()
                    mapped = np.asarray(np.memmap(file, block.dtype, "r"))
                return mapped.reshape(-1, *block.shape[1:])
        return np.concatenate(buffered)

    def blocks(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Iterate over an array in blocks of at most ``block_rows`` rows."""
        return (
            rows[start : start + self.block_rows]
            for start in range(0, len(rows), self.block_rows)
        )


class PriorityQueue:
    """Priority queue of integer tuples, ordered by their first field with FIFO tie-breaking.

    Tuples are pushed and popped in batches, as array rows. They are stored in sorted runs, which
    are merged six at a time like the levels of an external merge sort.
    """

    def __init__(self, disk: SpillStorage, blocks: Iterable[np.ndarray] = ()):
        self._disk = disk
        self._runs: list[np.ndarray] = []
        self._levels: list[int] = []
        self._peeked_from = np.empty(0, np.intp)
        for block in blocks:
            self.push(block)

    def __bool__(self) -> bool:
        return bool(self._runs)

    def push(self, rows: np.ndarray) -> None:
        """Add tuples."""
        self.push_sorted(rows.take(stable_argsort(rows[:, 0]), axis=0))

    def push_sorted(self, rows: np.ndarray) -> None:
        """Add tuples that are already sorted."""
        if not len(rows):
            return
        self._runs.append(rows)
        self._levels.append(0)
        tail = slice(-_RUNS_PER_MERGE, None)
        while self._levels[tail].count(self._levels[-1]) == _RUNS_PER_MERGE:
            merge_queue = PriorityQueue(self._disk)
            merge_queue._runs, merge_queue._levels = (
                self._runs[tail],
                self._levels[tail],
            )
            self._runs[tail] = [self._disk.keep(merge_queue.drain())]
            self._levels[tail] = [self._levels[-1] + 1]

    def peek(self, count: int) -> np.ndarray:
        """Return a sorted copy of at least the first ``count`` tuples, or all if there are fewer."""
        run_bounds = [
            (run[count - 1, 0], i)
            for i, run in enumerate(self._runs)
            if len(run) > count
        ]
        heads = [run[:count] for run in self._runs]
        if run_bounds:
            bound, bound_run = min(run_bounds)
            heads = [
                head[
                    : head[:, 0].searchsorted(
                        bound, "right" if i <= bound_run else "left"
                    )
                ]
                for i, head in enumerate(heads)
            ]
        rows = np.concatenate(heads)
        order = rows[:, 0].argsort(kind="stable")
        self._peeked_from = np.arange(len(heads)).repeat([len(head) for head in heads])[
            order
        ]
        return rows.take(order, axis=0)

    def drop(self, count: int) -> None:
        """Remove the first ``count`` tuples returned by the immediately preceding ``peek``."""
        consumed = np.bincount(
            self._peeked_from[:count], minlength=len(self._runs)
        ).tolist()
        remaining = [i for i, run in enumerate(self._runs) if consumed[i] < len(run)]
        self._runs = [self._runs[i][consumed[i] :] for i in remaining]
        self._levels = [self._levels[i] for i in remaining]

    def drain(self) -> Iterator[np.ndarray]:
        """Remove and yield all tuples in sorted batches."""
        while self:
            rows = self.peek(self._disk.block_rows)
            self.drop(len(rows))
            yield rows


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort integer keys, using radix sort when their range is small."""
    if len(keys) > 256 and np.ptp(keys) < 1 << 16:
        keys = (keys - keys.min()).astype(np.uint16)
    return keys.argsort(kind="stable")
