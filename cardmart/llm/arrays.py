"""Text and array utilities for code that runs on executors."""

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PUNCTUATION_TO_SPACES = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# UTF-8 encodings of the Latin-1 symbols (U+00A0 to U+00BF) and the General Punctuation block.
_UNICODE_PUNCTUATION_PATTERNS = (
    re.compile(rb"\xc2[\xa0-\xbf]"),
    re.compile(rb"\xe2\x80[\x80-\xbf]"),
)


def iter_text_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = 1 << 18
) -> Iterator[pa.RecordBatch]:
    """Yield slices of whole rows with about ``chunk_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        end_offsets = np.cumsum(pc.binary_length(batch["text"]).to_numpy() + 64)
        for start, end in pairwise(
            [*find_run_starts(end_offsets // chunk_bytes), len(batch)]
        ):
            yield batch.slice(start, end - start)


def tokenize(text: bytes) -> list[bytes]:
    """Lowercase UTF-8 text and split it into words on whitespace and punctuation."""
    text = (
        text.decode(errors="replace").lower().encode().translate(_PUNCTUATION_TO_SPACES)
    )
    for pattern in _UNICODE_PUNCTUATION_PATTERNS:
        text = pattern.sub(b" ", text)
    return text.split()


def hash_words(texts: Sequence[Sequence[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes and the word count of each text."""
    counts = np.fromiter(map(len, texts), np.int64, len(texts))
    hashes = map(xxhash.xxh3_64_intdigest, chain.from_iterable(texts))
    return np.fromiter(hashes, np.uint64, counts.sum()), counts


def find_word_spans(
    texts: pa.Array,
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return the space-joined texts, word start and end offsets, and the word count of each text.

    Words are split on ASCII whitespace. The joined buffer is padded with eight trailing spaces.
    """
    joined = b" ".join([b"", *texts.to_pylist(), b" " * 7])
    byte_values = np.frombuffer(joined, np.uint8)
    is_space = (byte_values == 0x20) | (byte_values >= 0x09) & (byte_values <= 0x0D)
    boundaries = np.flatnonzero(is_space[1:] != is_space[:-1])
    starts = boundaries[::2] + 1
    ends = boundaries[1::2] + 1
    text_ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    return joined, starts, ends, np.diff(starts.searchsorted(text_ends), prepend=0)


def hash_split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash the words found by ``find_word_spans``, returning hashes and per-text word counts.

    Unlike ``hash_words``, this does not allocate a Python object for words of up to 16 bytes.
    """
    joined, starts, ends, counts = find_word_spans(texts)
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
    lengths = (ends - starts).view(np.uint64)

    def avalanche(values: np.ndarray) -> np.ndarray:
        return mix64(mix64(mix64(values)))

    hashes = avalanche(
        avalanche(uint64_view[starts] << 8 * (8 - np.minimum(lengths, 8))) + lengths
    )
    long_idx = np.flatnonzero(lengths > 8)
    hashes[long_idx] = avalanche(hashes[long_idx] + uint64_view[ends[long_idx] - 8])
    long_idx = long_idx[lengths[long_idx] > 16]
    words = (
        joined[a:b] for a, b in zip(starts[long_idx].tolist(), ends[long_idx].tolist())
    )
    hashes[long_idx] = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words), np.uint64, len(long_idx)
    )
    return hashes, counts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that both high and low bits depend on all input bits."""
    values = values * _HASH_MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


def hash_windows(
    hashes: np.ndarray, offsets: Sequence[int], seed: int = 0
) -> np.ndarray:
    """Hash the values at the given offsets from each position, zero-padding past the end."""
    padded = np.concatenate([hashes, np.zeros(max(offsets), np.uint64)])
    result = np.full(len(hashes), seed, np.uint64)
    for offset in offsets:
        result = mix64(result + padded[offset : offset + len(hashes)])
    return result


def group_indices_and_positions(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position in its group, given contiguous group sizes."""
    groups = np.repeat(np.arange(len(counts)), counts)
    return groups, np.arange(len(groups)) - np.repeat(
        np.cumsum(counts) - counts, counts
    )


def sum_by_group(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum ``values`` over contiguous groups of the given sizes. Empty groups sum to 0."""
    sums = np.zeros(len(counts))
    non_empty = counts > 0
    sums[non_empty] = np.add.reduceat(
        values, (np.cumsum(counts) - counts)[non_empty], dtype=np.float64
    )
    return sums


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them in sorted order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )


def to_list_array(values: np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and the start offset of each list."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_list_array(matrix.ravel(), np.arange(len(matrix)) * matrix.shape[1])
