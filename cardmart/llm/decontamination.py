"""Detect benchmark contamination in training documents using spaced-seed hashing.

A mask such as ``1110001101`` hashes the tokens at its 1 positions, so a seed tolerates
substitutions at its 0 positions. Benchmark seeds are joined to document seeds, and each candidate
match is then verified by comparing the surrounding tokens.

A fixed-size bitmap filter drops most non-matching document seeds before the join. It only affects
performance: the larger the benchmark, the more false positives reach the join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    bit_count,
    col,
    collect_set,
    expr,
    least,
    lit,
    pmod,
    sort_array,
    zip_with,
)

from cardmart.llm.arrays import (
    hash_words,
    matrix_to_list_array,
    group_indices_and_positions,
    iter_text_chunks,
    tokenize,
    hash_windows,
)
from cardmart.llm.corpus import row_key, stored, text_bytes, exclude_keys
from cardmart.operators.joins import lookup
from cardmart.session import compact_for_write, materialize, repartition_small_scan

_BITMAP_BITS = 1 << 26


@dataclass(frozen=True)
class SeedFamily:
    """Seed masks for matching ``window`` aligned tokens with up to ``substitutions`` mismatches.

    For every combination of mismatch positions, at least one mask placement must avoid them all.
    Otherwise some overlaps would be missed.
    """

    masks: tuple[str, ...] = ("1011111", "1110001101")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "a window has at most 32 tokens, and more than its substitutions"
            )
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"no mask survives substitutions at the positions {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The token offsets hashed by each mask."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def lead(self) -> int:
        """The maximum number of tokens that can precede a seed within a window."""
        return self.window - min(offsets[-1] + 1 for offsets in self.offsets)


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Return one row per alignment of a document (``doc_id``) with a benchmark item (``item_id``).

    ``start`` and ``end`` are the overlap's token offsets in the document, and ``item_start`` is its
    offset in the item. Tokens are lowercased words without punctuation. Items shorter than a window
    must match exactly and in full. Null items and items shorter than every mask never match.
    """
    return _overlaps(docs, benchmark, family).select(
        "key.doc_id", "item_id", "start", "end", "item_start"
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Flag each input row that overlaps a benchmark item.

    Returns ``doc_id``, ``contaminated``, ``item_ids`` and ``longest_overlap`` in tokens. Rows are
    evaluated independently, even if their id is null or duplicated. Null and empty texts are never
    flagged. Items with a null id still count as contamination but are omitted from ``item_ids``.
    """
    overlap_stats = (
        _overlaps(docs, benchmark, family)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("items"),
            F.max(col("end") - col("start")).alias("longest"),
        )
    )
    return (
        docs.select(row_key(docs).alias("key"))
        .join(overlap_stats, "key", "left")
        .selectExpr(
            "key.doc_id",
            "longest IS NOT NULL AS contaminated",
            "coalesce(items, array()) AS item_ids",
            "coalesce(longest, 0) AS longest_overlap",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, family: SeedFamily = SeedFamily()
) -> DataFrame:
    """Drop the rows that ``flag_contamination`` would flag, preserving all columns."""
    return exclude_keys(
        docs, row_key(docs), _overlaps(docs, benchmark, family).select("key").distinct()
    )


@stored
def _overlaps(docs: DataFrame, benchmark: DataFrame, family: SeedFamily) -> DataFrame:
    items = benchmark.select(col("item_id").cast("bigint").alias("key"), text_bytes())
    item_seeds = materialize(
        _extract_seeds(items, family, padding=1).selectExpr(
            "seed",
            "key AS item_id",
            "start AS item_start",
            "n_tokens",
            "around AS item_around",
        ),
        "item-seeds",
    )
    texts = repartition_small_scan(
        docs.select(row_key(docs).alias("key"), text_bytes())
    )
    doc_seeds = _extract_seeds(
        texts, family, padding=0, bitmap=_broadcast_seed_bitmap(item_seeds)
    ).drop("n_tokens")
    candidates = lookup(materialize(doc_seeds, "seeds"), item_seeds, ["seed"])

    min_matches = least(lit(family.window - family.substitutions), "n_tokens")
    return compact_for_write(
        candidates.filter(_max_matching_tokens(family) >= min_matches)
        .groupBy("key", "item_id", (col("start") - col("item_start")).alias("diagonal"))
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("item_start").alias("item_start"),
        )
    )


def _max_matching_tokens(family: SeedFamily) -> Column:
    """Return the maximum number of matching tokens in any window around a seed match."""
    matches = zip_with(
        "around", "item_around", lambda left, right: (left == right).cast("long")
    )
    window_masks = [(2**family.window - 1) << shift for shift in range(family.lead + 1)]
    return aggregate(
        matches,
        lit(0).cast("long"),
        lambda acc, bit: acc * 2 + bit,
        lambda acc: array_max(
            array(*(bit_count(acc.bitwiseAND(w)) for w in window_masks))
        ),
    )


def _broadcast_seed_bitmap(seeds: DataFrame) -> Broadcast:
    """Build and broadcast an 8 MiB bitmap with the bit for each seed hash set."""
    words = (
        seeds.select(pmod("seed", lit(_BITMAP_BITS)).cast("int").alias("bit"))
        .groupBy(expr("bit div 64").alias("word"))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))").alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_BITMAP_BITS // 64, "<i8")
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy()
    return seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_seeds(
    texts: DataFrame, family: SeedFamily, padding: int, bitmap: Broadcast | None = None
) -> DataFrame:
    """Return one row per seed with its context token hashes, using ``padding`` outside the text."""
    schema = (
        f"key {texts.schema['key'].dataType.simpleString()}, seed bigint, start bigint, "
        "end bigint, n_tokens bigint, around array<bigint>"
    )
    return texts.mapInArrow(partial(_hash_seeds, family, padding, bitmap), schema)


def _hash_seeds(
    family: SeedFamily,
    padding: int,
    bitmap: Broadcast | None,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    context_offsets = np.arange(-family.lead, family.window)
    for chunk in iter_text_chunks(batches):
        hashes, counts = hash_words(
            [tokenize(text) for text in chunk["text"].to_pylist()]
        )
        row_idx, starts = group_indices_and_positions(counts)
        text_lengths = counts[row_idx]
        for mask_idx, offsets in enumerate(family.offsets):
            seeds = hash_windows(hashes, offsets, mask_idx).view(np.int64)
            is_candidate = starts + offsets[-1] < text_lengths
            if bitmap is not None:
                bit_idx = seeds & (_BITMAP_BITS - 1)
                is_candidate &= bitmap.value[bit_idx >> 3] >> (bit_idx & 7) & 1 > 0
            seed_idx = np.flatnonzero(is_candidate)
            context_pos = starts[seed_idx, None] + context_offsets
            context = hashes.view(np.int64).take(
                seed_idx[:, None] + context_offsets, mode="clip"
            )
            context[
                (context_pos < 0) | (context_pos >= text_lengths[seed_idx, None])
            ] = padding
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row_idx[seed_idx]),
                    "seed": seeds[seed_idx],
                    "start": starts[seed_idx],
                    "end": starts[seed_idx] + offsets[-1] + 1,
                    "n_tokens": text_lengths[seed_idx],
                    "around": matrix_to_list_array(context),
                }
            )
