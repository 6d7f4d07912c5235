"""Deduplicate passages that occur in an earlier document, using fixed-block anchors.

If the earlier document is split into blocks of ``b`` words, any repeat of ``2 b - 1`` words covers
at least one full block. Only those blocks are indexed, and every sliding window of ``b`` words
probes the index.

Each hit is then extended in both directions. Pairwise text comparison would be quadratic for a
passage shared by many documents, so each side of a hit fingerprints its own full-length extensions.
An extension is confirmed if an earlier document has the same fingerprint, and overlapping extensions
are merged into maximal repeats.

There can be as many probes, hits and extensions as words, so they are shuffled as packed binary
records rather than individual rows. The number of buckets scales with the corpus size.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from cardmart.llm.arrays import (
    to_list_array,
    hash_split_words,
    merge_spans,
    group_indices_and_positions,
    find_run_starts,
    mix64,
    iter_text_chunks,
    hash_windows,
    find_word_spans,
)
from cardmart.llm.corpus import select_texts_with_id, stored
from cardmart.session import materialize, get_shuffle_partitions

# A mark packs a word position with two bit flags: _ANCHOR if the window there is an indexed block,
# and _FOUND if it counts as a hit without a lookup.
_ANCHOR, _FOUND, _FLAG_BITS = 1, 2, 2

_POSITION_DTYPE = np.dtype([("doc_id", "<i8"), ("mark", "<u4")])
_WINDOW_DTYPE = np.dtype([*_POSITION_DTYPE.descr, ("low", "<u4")])
_EXTENSION_DTYPE = np.dtype([*_WINDOW_DTYPE.descr, ("high", "<u8")])
_PACKED_SCHEMA = "bucket bigint, records binary"

_WINDOWS_PER_BUCKET = 1 << 20
_BUCKETS_PER_TASK = 4
_PACK_BATCH_SIZE = 1 << 19
# Sample one in this many windows to size the buckets. This affects partitioning only, never results.
_SAMPLE_STEP = 256
_MAX_HOT_KEYS = 1 << 20

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(docs: DataFrame, min_words: int = 13) -> DataFrame:
    """Remove each passage of at least ``min_words`` words that also occurs in a document with a lower id.

    Returns ``doc_id``, ``n_words``, the ``removed`` spans (half-open word positions) and the
    remaining ``text`` with its original whitespace. Words are split on ASCII whitespace and compared
    without normalization, using 96-bit fingerprints. Duplicates are detected against the original
    input, and repeats within a single document are kept. Null text becomes an empty string. Rows are
    deduplicated by id, and rows with a null id are dropped.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = select_texts_with_id(docs)
    repeats_df = _repeats(texts, min_words)
    schema = "doc_id bigint, n_words bigint, removed array<struct<start: bigint, end: bigint>>"
    return (
        texts.join(repeats_df, "doc_id", "left")
        .mapInArrow(_remove_spans, f"{schema}, text binary")
        .withColumn("text", col("text").cast("string"))
    )


@stored
def _repeats(texts: DataFrame, width: int) -> DataFrame:
    """Return each document's spans of ``width``-word windows that also occur in an earlier document."""
    block = (width + 1) // 2
    buckets, hot_keys = _plan_buckets(texts, block)
    candidates_df = _hits(texts, block, width - block, buckets, hot_keys)
    extensions_df = texts.join(candidates_df, "doc_id").mapInArrow(
        partial(_pack_extensions, width, buckets), _PACKED_SCHEMA
    )
    confirmed_df = _apply_per_bucket(
        extensions_df, buckets, partial(_verify_extensions, buckets), _PACKED_SCHEMA
    )
    return _positions_to_spans(confirmed_df, buckets, 0, width)


@stored
def _hits(
    texts: DataFrame, block: int, flank: int, buckets: int, common: np.ndarray
) -> DataFrame:
    """Return each document's spans of start positions for windows containing a matched block or probe.

    Keys are short, so hash collisions cause a few false positives. Their extensions fail
    verification like those of any match that is too short.
    """
    windows_df = texts.mapInArrow(
        partial(_pack_windows, block, buckets, common), _PACKED_SCHEMA
    )
    hits_df = _apply_per_bucket(
        windows_df, buckets, partial(_probe_bucket, buckets), _PACKED_SCHEMA
    )
    return _positions_to_spans(hits_df, buckets, flank, 1)


def _apply_per_bucket(
    packed_df: DataFrame, buckets: int, step: Callable, schema: str
) -> DataFrame:
    """Apply ``step`` to each bucket, repartitioning if needed so each task handles only a few buckets."""
    num_tasks = buckets // _BUCKETS_PER_TASK
    if num_tasks > get_shuffle_partitions(packed_df.sparkSession):
        packed_df = packed_df.repartition(num_tasks, "bucket")
    return packed_df.groupBy("bucket").applyInArrow(lambda bucket: step(bucket), schema)


def _positions_to_spans(
    positions_df: DataFrame, buckets: int, before: int, after: int
) -> DataFrame:
    """Expand packed positions into merged spans and return their ``starts`` and ``ends`` per document."""
    schema = "doc_id bigint, starts array<int>, ends array<int>"
    return _apply_per_bucket(
        positions_df, buckets, partial(_merge_bucket_spans, before, after), schema
    )


def _plan_buckets(texts: DataFrame, block: int) -> tuple[int, np.ndarray]:
    """Return the bucket count and the hot keys that would each fill over a quarter of a bucket.

    Hot keys count as hits without a lookup, which avoids skew. Any beyond ``_MAX_HOT_KEYS`` are
    looked up normally.
    """
    keys_df = texts.mapInArrow(partial(_sample_keys, block), "key bigint")
    counts_df = materialize(keys_df.groupBy("key").count(), "sampled-keys")
    sample_size = counts_df.select(F.sum("count")).first()[0] or 0
    required_buckets = math.ceil(sample_size * _SAMPLE_STEP / _WINDOWS_PER_BUCKET)
    buckets = max(required_buckets, get_shuffle_partitions(texts.sparkSession))
    skewed_df = counts_df.filter(col("count") > max(1, sample_size / buckets / 4))
    hot_keys = skewed_df.orderBy(desc("count"), "key").limit(_MAX_HOT_KEYS).toArrow()
    return buckets, np.sort(hot_keys["key"].to_numpy().view(np.uint64))


def _compute_window_keys(
    chunk: pa.RecordBatch, block: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash key, document id and start position of every window of ``block`` words."""
    hashes, counts = hash_split_words(chunk["text"])
    row_indices, starts = group_indices_and_positions(counts)
    in_bounds = starts + block <= counts[row_indices]
    keys = hash_windows(hashes, range(block))
    return (
        keys[in_bounds],
        chunk["doc_id"].to_numpy()[row_indices[in_bounds]],
        starts[in_bounds],
    )


def _sample_keys(
    block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        keys, doc_ids, starts = _compute_window_keys(chunk, block)
        is_sampled = (
            mix64(doc_ids.view(np.uint64)).view(np.int64) + starts
        ) % _SAMPLE_STEP == 0
        yield pa.record_batch({"key": keys[is_sampled].view(np.int64)})


def _build_records(kind: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), kind)
    for name, values in zip(kind.names, fields):
        records[name] = values
    return records


def _coalesce_chunks(
    chunks: Iterable[tuple[np.ndarray, ...]],
) -> Iterator[list[np.ndarray]]:
    """Concatenate the arrays of consecutive chunks until they are large enough to pack efficiently."""
    buffered, size = [], 0
    for chunk in chunks:
        buffered.append(chunk)
        size += len(chunk[0])
        if size >= _PACK_BATCH_SIZE:
            combined = list(map(np.concatenate, zip(*buffered)))
            buffered = []
            size = 0
            yield combined
    if size:
        yield list(map(np.concatenate, zip(*buffered)))


def _pack_records(
    records: np.ndarray, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Serialize records into one row per bucket, partitioned by the high 32 bits of their hashes.

    Records are byte-transposed: all first bytes, then all second bytes, and so on. The high bytes
    of ids and positions then form runs that compress well in the shuffle.
    """
    bucket = ((hashes >> 32) * buckets >> 32).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket, kind="stable")
    bucket = bucket[order]
    record_bytes = (
        records.view(np.uint8).reshape(-1, records.itemsize).take(order, axis=0)
    )
    bucket_starts = find_run_starts(bucket)
    payloads = [
        record_bytes[a:b].T.tobytes()
        for a, b in pairwise([*bucket_starts.tolist(), len(bucket)])
    ]
    return pa.record_batch(
        {
            "bucket": bucket[bucket_starts].astype(np.int64),
            "records": pa.array(payloads, pa.binary()),
        }
    )


def _unpack_records(bucket: pa.Table, kind: np.dtype) -> np.ndarray:
    payloads = (
        np.frombuffer(payload, np.uint8) for payload in bucket["records"].to_pylist()
    )
    return np.frombuffer(
        b"".join(p.reshape(kind.itemsize, -1).T.tobytes() for p in payloads), kind
    )


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(mix64(doc_ids.view(np.uint64)))


def _pack_positions(records: np.ndarray, mask: np.ndarray, buckets: int) -> pa.Table:
    """Pack the positions of the records selected by ``mask``, bucketed by document id."""
    doc_ids = records["doc_id"][mask]
    positions = _build_records(_POSITION_DTYPE, doc_ids, records["mark"][mask])
    return pa.Table.from_batches(
        [_pack_records(positions, _hash_doc_ids(doc_ids), buckets)]
    )


def _pack_windows(
    block: int, buckets: int, common: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack windows, bucketing by the high 32 bits of each key and storing only the low 32 bits."""
    for keys, doc_ids, starts in _coalesce_chunks(
        _compute_window_keys(chunk, block) for chunk in iter_text_chunks(batches)
    ):
        marks = starts << _FLAG_BITS | (starts % block == 0) * _ANCHOR
        if len(common):
            is_hot_key = common.take(common.searchsorted(keys), mode="clip") == keys
            marks[is_hot_key] |= _FOUND
            keys[is_hot_key] = _hash_doc_ids(doc_ids[is_hot_key])
        yield _pack_records(
            _build_records(_WINDOW_DTYPE, doc_ids, marks, keys), keys, buckets
        )


def _probe_bucket(buckets: int, bucket: pa.Table) -> pa.Table:
    """Find probes that match an earlier document's block, and blocks that a later document probes."""
    windows = _unpack_records(bucket, _WINDOW_DTYPE)
    # Sorting each key together with its index is several times faster than an argsort.
    indexed_keys = windows["low"].astype(np.uint64) << 32 | np.arange(
        len(windows), dtype=np.uint64
    )
    indexed_keys.sort()
    windows = windows.take(indexed_keys.astype(np.uint32))
    starts = find_run_starts(windows["low"])
    sizes = np.diff(starts, append=len(windows))

    ids = windows["doc_id"]
    is_block = windows["mark"] & _ANCHOR > 0
    min_block_id = np.minimum.reduceat(
        np.where(is_block, ids, np.iinfo(np.int64).max), starts
    )
    max_probe_id = np.maximum.reduceat(ids, starts)
    is_hit = (ids > np.repeat(min_block_id, sizes)) | is_block & (
        ids < np.repeat(max_probe_id, sizes)
    )
    return _pack_positions(windows, is_hit | (windows["mark"] & _FOUND > 0), buckets)


def _merge_bucket_spans(before: int, after: int, bucket: pa.Table) -> pa.Table:
    records = _unpack_records(bucket, _POSITION_DTYPE)
    encoded_ids = pa.array(records["doc_id"]).dictionary_encode()
    # Put the document index in the high 32 bits so spans from different documents never merge.
    base = encoded_ids.indices.to_numpy().astype(np.int64) << 32
    positions = base + (records["mark"] >> _FLAG_BITS)
    starts, ends = merge_spans(np.maximum(positions - before, base), positions + after)
    doc_offsets = find_run_starts(starts >> 32)
    return pa.table(
        {
            "doc_id": encoded_ids.dictionary,
            "starts": to_list_array(starts.astype(np.int32), doc_offsets),
            "ends": to_list_array(ends.astype(np.int32), doc_offsets),
        }
    )


def _compute_extensions(chunk: pa.RecordBatch, width: int) -> tuple[np.ndarray, ...]:
    """Return the document id, mark and fingerprint of every ``width``-word window containing a hit."""
    hashes, counts = hash_split_words(chunk["text"])
    span_starts, span_ends = (
        chunk[name].flatten().to_numpy() for name in ("starts", "ends")
    )
    span_indices, offsets = group_indices_and_positions(span_ends - span_starts)
    row_indices = group_indices_and_positions(
        chunk["starts"].value_lengths().to_numpy()
    )[0][span_indices]
    starts = span_starts[span_indices] + offsets
    in_bounds = starts + width <= counts[row_indices]
    row_indices = row_indices[in_bounds]
    starts = starts[in_bounds]
    flat_indices = (np.cumsum(counts) - counts)[row_indices] + starts
    low, high = (
        hash_windows(hashes, range(width), seed)[flat_indices] for seed in (2, 1)
    )
    return chunk["doc_id"].to_numpy()[row_indices], starts << _FLAG_BITS, low, high


def _pack_extensions(
    width: int, buckets: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack extensions bucketed by fingerprint, or by document id if already confirmed within the batch.

    This limits skew: however common a passage is, only the earliest document in each batch sends it
    to the fingerprint's bucket.
    """
    for fields in _coalesce_chunks(
        _compute_extensions(chunk, width) for chunk in iter_text_chunks(batches)
    ):
        extensions = _build_records(_EXTENSION_DTYPE, *fields)
        is_duplicate = _has_earlier_duplicate(extensions)
        extensions["mark"][is_duplicate] |= _FOUND
        hashes = np.where(
            is_duplicate, _hash_doc_ids(extensions["doc_id"]), extensions["high"]
        )
        yield _pack_records(extensions, hashes, buckets)


def _has_earlier_duplicate(extensions: np.ndarray) -> np.ndarray:
    """Return a mask of the extensions whose fingerprint also occurs in an earlier document."""
    order = np.argsort(extensions["high"])
    high = extensions["high"][order]
    low = extensions["low"][order]
    starts = find_run_starts(high)
    if np.any((high[1:] == high[:-1]) & (low[1:] != low[:-1])):
        order = order[np.lexsort((low, high))]
        starts = np.union1d(starts, find_run_starts(extensions["low"][order]))
    ids = extensions["doc_id"][order]
    min_ids = np.repeat(
        np.minimum.reduceat(ids, starts), np.diff(starts, append=len(ids))
    )
    is_duplicate = np.empty(len(ids), bool)
    is_duplicate[order] = ids > min_ids
    return is_duplicate


def _verify_extensions(buckets: int, bucket: pa.Table) -> pa.Table:
    extensions = _unpack_records(bucket, _EXTENSION_DTYPE)
    is_duplicate = _has_earlier_duplicate(extensions) | (
        extensions["mark"] & _FOUND > 0
    )
    return _pack_positions(extensions, is_duplicate, buckets)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        _, word_starts, _, counts = find_word_spans(chunk["text"])
        columns = (chunk[name].to_pylist() for name in ("text", "starts", "ends"))
        removed_spans, cleaned_texts = [], []
        for text, starts, ends, doc_end, count in zip(
            *columns, np.cumsum(counts), counts
        ):
            spans = list(zip(starts or (), ends or ()))
            removed_spans.append(spans)
            cleaned_texts.append(
                _remove_word_spans(text, word_starts[doc_end - count : doc_end], spans)
                if spans
                else text
            )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": counts,
                "removed": pa.array(removed_spans, _SPANS_TYPE),
                "text": pa.array(cleaned_texts, pa.binary()),
            }
        )


def _remove_word_spans(
    text: bytes, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove the given word spans from the text, including each removed word's trailing whitespace."""
    indent = len(text) - len(text.lstrip())
    offsets = np.append(word_starts - word_starts[0] + indent, len(text))
    boundaries = [0, *offsets[np.ravel(spans)].tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(boundaries[::2], boundaries[1::2]))
