"""Remove long duplicate byte substrings from a corpus using sharded suffix arrays.

Identical windows share an anchor (minimizer): the minimum hash of their fixed-length substrings.
Texts are split into segments of consecutive windows with the same anchor, so partitioning by anchor
co-locates all copies of a window. Identical segments are counted and deduplicated before their text
is shuffled, and anchors with a single non-periodic segment are skipped. Each shard's suffix array
is built by external induced sorting, and adjacent suffixes with a long enough common prefix mark
the duplicates.

Skewed anchors have too many distinct segments for one shard, for example at the boundaries of a
passage shared by a third of all documents. They are split by re-segmenting with longer anchors. The
longest anchor is the window itself, so every group is eventually split and no data is dropped.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr, inline, lit, struct

from cardmart.llm.arrays import (
    merge_spans,
    group_indices_and_positions,
    find_run_starts,
    mix64,
    iter_text_chunks,
)
from cardmart.llm.corpus import select_texts_with_id, stored
from cardmart.llm.induced_sorting import COMMON, POSITION, sort_suffixes
from cardmart.llm.spill import SpillStorage, PriorityQueue
from cardmart.operators.joins import lookup
from cardmart.session import get_hadoop_path, materialize, create_scratch_folder

_SPAN_SCHEMA = "doc_id bigint, start bigint, end bigint"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
# Shard alphabet: the end-of-shard sentinel, the segment separator, then the 256 byte values.
_END, _SEPARATOR, _FIRST_BYTE = range(3)


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and spill settings for suffix sorting. They do not affect the result.

    An anchor whose distinct segments exceed ``anchor_bytes`` is split. ``disk`` controls where and
    when a task spills. It defaults to the shared scratch folder, if executors have it mounted.
    Object stores cannot be memory-mapped, so in that case shards are sorted without spilling.
    """

    shard_bytes: int = 1 << 22
    anchor_bytes: int = 1 << 20
    disk: SpillStorage | None = None


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove all occurrences of every substring of ``min_bytes`` bytes that appears more than once.

    Returns one row per document with ``doc_id``, ``n_bytes``, the maximal ``removed`` spans
    (half-open UTF-8 byte offsets) and the ``kept`` bytes, which may start or end mid-character.
    Occurrences may be in the same document and may overlap, but never cross document boundaries.
    Duplicates are detected on the original input. Null text is treated as empty. Rows are
    deduplicated by id so they do not match each other, and rows with a null id are dropped.
    """
    if min_bytes < 1:
        raise ValueError("a repeat has at least one byte")
    texts = select_texts_with_id(docs)
    schema = "doc_id bigint, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>"
    texts_with_spans = texts.join(
        _repeats(texts, min_bytes, sharding), "doc_id", "left"
    )
    return texts_with_spans.mapInArrow(_remove_spans, f"{schema}, kept binary")


@stored
def _repeats(texts: DataFrame, width: int, sharding: ShardingConfig) -> DataFrame:
    """Return the ``spans`` that cover each document's repeated windows."""
    fragments = texts.withColumn("offset", lit(0).cast("bigint"))
    span_dfs = []
    for anchor_width in sorted({width - width // 2, width - width // 25, width}):
        duplicate_spans, candidates = _deduplicate_segments(
            fragments, width, anchor_width
        )
        is_skewed = col("anchor_bytes") > max(sharding.anchor_bytes, 2 * width)
        if anchor_width == width:
            is_skewed = lit(False)
        span_dfs += [
            duplicate_spans,
            _sort_shards(candidates.filter(~is_skewed), width, sharding),
        ]
        fragments = candidates.filter(is_skewed).selectExpr(
            "doc_id", "text", "start AS offset"
        )
        if fragments.isEmpty():
            break
    spans = collect_list(struct("start", "end")).alias("spans")
    return reduce(DataFrame.union, span_dfs).groupBy("doc_id").agg(spans)


def _deduplicate_segments(
    fragments: DataFrame, width: int, anchor_width: int
) -> tuple[DataFrame, DataFrame]:
    """Return the spans of duplicate segments and the distinct segments that need suffix sorting."""
    segments = materialize(
        fragments.mapInArrow(
            partial(_split_into_segments, width, anchor_width),
            f"anchor bigint, digest bigint, periodic boolean, offset bigint, {_SPAN_SCHEMA}",
        ),
        "segments",
    )
    anchor_flags = segments.groupBy("anchor").agg(
        expr("count(*) > 1 OR any(periodic) AS shared")
    )
    shared_anchors = materialize(
        anchor_flags.filter("shared").select("anchor"), "anchors"
    )
    shared_segments = materialize(
        lookup(segments, shared_anchors, ["anchor"], "semi"), "shared"
    )

    first_occurrence = F.min(
        struct("doc_id", "offset", "start", "end", "periodic")
    ).alias("first")
    distinct_segments = shared_segments.groupBy("anchor", "digest").agg(
        count("*").alias("copies"), first_occurrence
    )
    distinct_segments = materialize(
        distinct_segments.select("anchor", "digest", "copies", "first.*"), "variants"
    )
    duplicate_keys = distinct_segments.filter("copies > 1").select("anchor", "digest")
    duplicate_spans = lookup(
        shared_segments, duplicate_keys, ["anchor", "digest"], "semi"
    ).select("doc_id", "start", "end")

    anchor_stats = distinct_segments.groupBy("anchor").agg(
        expr("sum(end - start) AS anchor_bytes"),
        expr("min(copies) = 1 AND (count(*) > 1 OR any(periodic)) AS open"),
    )
    candidate_spans = (
        lookup(
            distinct_segments,
            materialize(anchor_stats.filter("open"), "open-anchors"),
            ["anchor"],
        )
        .groupBy("doc_id", "offset")
        .agg(
            collect_list(struct("anchor", "anchor_bytes", "start", "end")).alias(
                "segments"
            )
        )
    )
    candidates = (
        fragments.join(materialize(candidate_spans, "wanted"), ["doc_id", "offset"])
        .select("doc_id", "offset", "text", inline("segments"))
        .withColumn(
            "text", expr("substring(text, int(start - offset) + 1, int(end - start))")
        )
    )
    return materialize(duplicate_spans, "copies"), materialize(candidates, "contested")


def _sort_shards(
    segments: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    spark = segments.sparkSession
    total_bytes = segments.selectExpr("sum(end - start)").first()[0] or 0
    parallelism = spark.sparkContext.defaultParallelism
    num_shards = parallelism * max(
        1, math.ceil(total_bytes / sharding.shard_bytes / parallelism)
    )

    disk = sharding.disk
    if disk is None:
        folder, file_system = get_hadoop_path(
            spark, create_scratch_folder(spark, "spill")
        )
        uri = urlparse(file_system.makeQualified(folder).toUri().toString())
        disk = SpillStorage(unquote(uri.path) if uri.scheme == "file" else None)
    sharded = segments.repartition(num_shards, "anchor").select(
        "doc_id", "start", "text"
    )
    return materialize(
        sharded.mapInArrow(partial(_find_shard_repeats, width, disk), _SPAN_SCHEMA),
        "sorted",
    )


def _sliding_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _split_into_segments(
    width: int, anchor_width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split text fragments into runs of consecutive windows with the same anchor.

    A segment is ``periodic`` if its anchor recurs within it, a necessary condition for two of its
    own windows to be equal. ``anchor`` and ``digest`` together form a key of about 120 bits.
    """
    hashes_per_window = width - anchor_width + 1
    for chunk in iter_text_chunks(batches, 1 << 16):
        texts = chunk["text"].to_pylist()
        joined = b"".join(texts)
        if len(joined) < width:
            continue
        symbols = np.frombuffer(joined, np.uint8).astype(np.uint64)
        hashes = _sliding_reduce(
            symbols, anchor_width, lambda left, right: mix64(left) + right
        )
        anchors = _sliding_reduce(hashes, hashes_per_window, np.minimum)

        sizes = np.array([len(text) for text in texts])
        text_starts = np.cumsum(sizes) - sizes
        starts = np.union1d(
            find_run_starts(anchors), text_starts[text_starts < len(anchors)]
        )
        rows = text_starts.searchsorted(starts, "right") - 1
        stops = np.minimum(
            np.append(starts[1:], len(anchors)), (text_starts + sizes)[rows] - width + 1
        )
        # Periodic text can keep the same anchor indefinitely, so split long runs.
        run_indices, part_indices = group_indices_and_positions(
            np.maximum(0, -((starts - stops) // width))
        )
        rows, starts = rows[run_indices], starts[run_indices] + part_indices * width
        stops = np.minimum(stops[run_indices], starts + width)

        anchor_hits = np.flatnonzero(hashes[hashes_per_window - 1 :] == anchors)
        ends = stops + width - 1
        digests = (
            xxhash.xxh3_64_intdigest(joined[start:end])
            for start, end in zip(starts, ends)
        )
        offsets = chunk["offset"].to_numpy()[rows]
        yield pa.record_batch(
            {
                "anchor": anchors[starts].view(np.int64),
                "digest": np.fromiter(digests, np.uint64).view(np.int64),
                "periodic": anchor_hits.searchsorted(stops)
                > anchor_hits.searchsorted(starts, "right"),
                "offset": offsets,
                "doc_id": chunk["doc_id"].take(rows),
                "start": starts - text_starts[rows] + offsets,
                "end": ends - text_starts[rows] + offsets,
            }
        )


def _find_shard_repeats(
    width: int, disk: SpillStorage, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the document spans covered by the repeated windows in one shard."""
    segment_metadata = []

    def iter_symbols() -> Iterator[np.ndarray]:
        for chunk in iter_text_chunks(batches):
            texts = chunk["text"].to_pylist()
            sizes = np.array([len(text) for text in texts])
            segment_metadata.append(
                np.array([chunk["doc_id"], chunk["start"], sizes + 1])
            )
            joined = np.frombuffer(b"".join(texts), np.uint8) + np.uint16(_FIRST_BYTE)
            yield np.insert(joined, np.cumsum(sizes), _SEPARATOR)
        yield np.array([_END], np.uint16)

    text = disk.keep(iter_symbols())
    if not segment_metadata:
        return
    doc_ids, offsets, sizes = np.concatenate(segment_metadata, axis=1)
    segment_starts = np.cumsum(sizes) - sizes
    has_window = disk.keep(
        np.repeat(
            np.tile([True, False], len(block)),
            np.ravel([[n - width, width] for n in block]),
        )
        for block in np.array_split(sizes, 1 + len(text) // disk.block_rows)
        if len(block)
    )

    repeated_positions = _find_repeated_windows(
        sort_suffixes(text, width, disk), has_window, width
    )
    for positions in PriorityQueue(disk, repeated_positions).drain():
        starts, ends = merge_spans(positions[:, 0], positions[:, 0] + width)
        rows = segment_starts.searchsorted(starts, "right") - 1
        shift = offsets[rows] - segment_starts[rows]
        spans = {"doc_id": doc_ids[rows], "start": starts + shift, "end": ends + shift}
        yield pa.record_batch(spans)


def _find_repeated_windows(
    suffixes: Iterable[np.ndarray], has_window: np.ndarray, width: int
) -> Iterator[np.ndarray]:
    """Yield the start positions of full windows that equal an adjacent one in the suffix array."""
    positions = groups = np.zeros(0, np.int64)
    last_group_id = 0
    for rows in suffixes:
        group_ids = last_group_id + np.cumsum(rows[:, COMMON] < width)
        last_group_id = group_ids[-1]
        is_full_window = has_window[rows[:, POSITION]]
        positions = np.append(positions[-1:], rows[is_full_window, POSITION])
        groups = np.append(groups[-1:], group_ids[is_full_window])
        is_duplicate = groups[1:] == groups[:-1]
        yield np.append(positions[1:][is_duplicate], positions[:-1][is_duplicate])[
            :, None
        ]


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        sizes, removed_spans, kept_bytes = [], [], []
        for text, spans in zip(chunk["text"].to_pylist(), chunk["spans"]):
            sizes.append(len(text))
            starts = ends = []
            if spans.is_valid:
                bounds = (bound.to_numpy() for bound in spans.values.flatten())
                starts, ends = (bound.tolist() for bound in merge_spans(*bounds))
            removed_spans.append(list(zip(starts, ends)))
            kept_bytes.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": sizes,
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "kept": pa.array(kept_bytes, pa.binary()),
            }
        )
