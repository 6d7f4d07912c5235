"""Near-duplicate detection using an inverted-index join on MinHash coordinates.

Each document is indexed under every (coordinate, value) pair of its signature, and two documents
are candidates when they collide in at least ``T`` of these posting lists. A document's ``T - 1``
longest lists can therefore be skipped: any match must also appear in one of the remaining lists,
its prefix. Only prefixes are merged, the skipped collisions are counted on the signatures (Li, Lu
and Lu, "Efficient merging and filtering algorithms for approximate string searches", 2008), and
each candidate is verified against the full shingle sets.

Document pairs are never materialized as rows. Documents are packed into blocks of bounded size.
Each task joins two blocks that share a posting list, skips documents that are already connected,
and emits only the edges that merge components. The first pass joins every block to one pilot block,
which connects even a very large duplicate cluster in linear time. The second pass joins all blocks
of the lists that still span multiple components, except blocks of the same component, so no edge
is missed. Before that pass, an exact length filter prunes documents with too many unique shingles
to have a match, which avoids pairwise comparison of many texts that share one common passage.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from cardmart.llm.arrays import (
    hash_words,
    matrix_to_list_array,
    mix64,
    iter_text_chunks,
    hash_windows,
)
from cardmart.llm.corpus import (
    select_texts_with_id,
    deduplicate_by_id,
    stored,
    exclude_keys,
)
from cardmart.operators.graph import connected_components
from cardmart.operators.joins import lookup, with_key_totals
from cardmart.session import compact_for_write, materialize_summary

_COORDINATE_BITS = 8
# Per-document overhead of the signature and postings in a task, in bytes, on top of the text.
_ROW_OVERHEAD_BYTES = 1024
_MAX_SLOTS_PER_LANE = 16


@dataclass(frozen=True)
class MinHash:
    """MinHash settings. Documents match when their word shingle sets reach Jaccard ``similarity``.

    ``miss_rate`` bounds the probability that a pair exactly at the threshold has too few collisions
    to become a candidate; that probability falls steeply at higher similarities. ``block_bytes``
    limits the work per task and does not affect the result.
    """

    similarity: Fraction = Fraction(3, 4)
    shingle_words: int = 5
    coordinates: int = 128
    miss_rate: float = 1e-6
    block_bytes: int = 1 << 19

    def __post_init__(self):
        if (
            not 0 < self.coordinates <= 1 << _COORDINATE_BITS
            or self.match_threshold() < 1
        ):
            raise ValueError(
                "use up to 256 coordinates, and enough of them for the miss rate"
            )

    def match_threshold(self) -> int:
        """Return the highest collision threshold that stays within the miss rate."""
        n, p = self.coordinates, float(self.similarity)
        cdf = accumulate(math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(prob <= self.miss_rate for prob in cdf)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a text as sorted 64-bit hashes."""
        word_hashes, (num_words,) = hash_words([text.lower().split()])
        window_hashes = hash_windows(word_hashes, range(self.shingle_words))
        sorted_hashes = np.sort(
            window_hashes[: max(1, num_words - self.shingle_words + 1)]
        )
        return np.append(
            sorted_hashes[:1],
            sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return a posting key per coordinate: the min hash with the coordinate in its low bits."""
        coordinates = np.arange(self.coordinates, dtype=np.uint64)
        multipliers = mix64(mix64(mix64(coordinates + 1))) | np.uint64(1)
        min_hashes = np.full(self.coordinates, np.iinfo(np.uint64).max)
        for start in range(0, len(shingles), 256):
            hashed = shingles[start : start + 256, None] * multipliers
            np.minimum(min_hashes, hashed.min(axis=0), out=min_hashes)
        return (min_hashes >> _COORDINATE_BITS << _COORDINATE_BITS | coordinates).view(
            np.int64
        )

    def similar(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using exact arithmetic."""
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        return int(overlap) >= self.similarity * int(len(left) + len(right) - overlap)


@stored
def near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each document.

    Each connected component is identified by its smallest id, and that document is kept. Words are
    split on ASCII whitespace and only A to Z are lowercased. A text shorter than a shingle counts
    as one shingle; a null or blank text has no shingles and never matches. Rows are deduplicated by
    id, and rows with a null id are dropped.
    """
    texts = select_texts_with_id(docs)
    sketches = _sketches(texts, minhash)
    duplicates = _copies(sketches)
    distinct = exclude_keys(
        sketches, col("doc_id"), duplicates.select("doc_id")
    ).filter("n_shingles > 0")
    candidates = _candidates(_prefixes(distinct, minhash), distinct, texts)

    labels = _find_components(candidates, minhash).toDF("leader", "component")
    with_leaders = sketches.select("doc_id", "n_shingles").join(
        duplicates, "doc_id", "left"
    )
    return (
        lookup(
            with_leaders.withColumn("leader", coalesce("leader", "doc_id")),
            labels,
            ["leader"],
            "left",
        )
        .select(
            "doc_id",
            "n_shingles",
            coalesce("component", "leader").alias("component_id"),
        )
        .withColumn("kept", expr("doc_id = component_id"))
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one row per ``near_duplicates`` component, plus the rows with a null id."""
    duplicate_ids = near_duplicates(docs, minhash).filter("NOT kept").select("doc_id")
    unique_docs = deduplicate_by_id(docs)
    return exclude_keys(unique_docs, unique_docs["doc_id"], duplicate_ids)


@stored
def _sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute each document's signature and the size and digest of its shingle set."""
    schema = "doc_id bigint, n_shingles bigint, digest binary, signature array<bigint>"
    return texts.mapInArrow(partial(_sketch_batches, minhash), schema)


@stored
def _copies(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate of a shingle set to its ``leader``, the lowest id with that set."""
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    duplicate_groups = by_digest.agg(
        F.min("doc_id").alias("leader"), count("*").alias("n")
    ).filter("n > 1")
    leaders = materialize_summary(duplicate_groups.drop("n"), "leaders")
    with_leaders = lookup(sketches.select("doc_id", "digest"), leaders, ["digest"])
    return compact_for_write(
        with_leaders.filter("doc_id != leader").select("doc_id", "leader")
    )


@stored
def _prefixes(sketches: DataFrame, minhash: MinHash) -> DataFrame:
    """Compute the ``prefix`` of each document that shares enough posting lists to have a match.

    ``heads`` holds the lowest document id of each prefix list. The smallest of these is ``home``,
    a grouping key that is usually the same across a duplicate cluster.
    """
    threshold = minhash.match_threshold()
    postings = sketches.select("doc_id", explode("signature").alias("key"))
    list_aggs = {"n": count("*"), "head": F.min("doc_id")}
    shared_postings = with_key_totals(postings, ["key"], list_aggs).filter("n > 1")
    return compact_for_write(
        shared_postings.groupBy("doc_id")
        .agg(sort_array(collect_list(struct("n", "key", "head"))).alias("lists"))
        .filter(size("lists") >= threshold)
        .withColumn("lists", F.slice("lists", 1, size("lists") - threshold + 1))
        .selectExpr(
            "doc_id", "lists.key AS prefix", "array_distinct(lists.head) AS heads"
        )
        .withColumn("home", array_min("heads"))
    )


@stored
def _candidates(
    prefixes: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    row_bytes = length("text").cast("bigint") + _ROW_OVERHEAD_BYTES
    sizes = sketches.select("doc_id", "n_shingles").join(prefixes, "doc_id", "semi")
    # Join the narrow table first: if it can be broadcast, only the candidates' texts are shuffled.
    joined = texts.join(materialize_summary(sizes, "sizes"), "doc_id").join(
        prefixes, "doc_id"
    )
    return compact_for_write(joined.withColumn("weight", row_bytes))


def _find_components(candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Label each matched ``doc_id`` with the smallest id in its connected ``component``."""
    singletons = candidates.withColumns(
        {"component": col("doc_id"), "side": _block_group_key("home")}
    )
    pilot_links = _join_blocks(
        singletons, _pilot_group_pairs(singletons), minhash, pilots_only=True
    )
    components = _label(pilot_links)

    unresolved = _within_reach(_unsettled(candidates, components, minhash), minhash)
    remaining_links = _join_blocks(
        unresolved, _all_group_pairs(unresolved), minhash, pilots_only=False
    )
    return (
        components
        if remaining_links.isEmpty()
        else _merged(components, _label(remaining_links))
    )


@stored
def _label(links: DataFrame) -> DataFrame:
    nodes = connected_components(links)
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("first"))
    labelled = lookup(nodes, materialize_summary(min_ids, "firsts"), ["component"])
    return compact_for_write(
        labelled.selectExpr("node AS doc_id", "first AS component")
    )


@stored
def _merged(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Update the labels after components, including singletons, have been merged into others."""
    with_merges = lookup(
        components, merges.toDF("component", "whole"), ["component"], "left"
    )
    relabelled = with_merges.selectExpr(
        "doc_id", "coalesce(whole, component) AS component"
    )
    return compact_for_write(
        relabelled.union(merges.join(components, "doc_id", "left_anti"))
    )


@stored
def _unsettled(
    candidates: DataFrame, components: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the documents in posting lists that span multiple components.

    Prefixes are restricted to those lists. A component larger than one block gets its own block
    group (``side``), which is never self-joined.
    """
    labelled = candidates.join(components, "doc_id", "left").withColumn(
        "component", coalesce("component", "doc_id")
    )
    columns = ["doc_id", "component", "weight"]
    labelled = materialize_summary(labelled.select(*columns, "prefix"), "labelled")
    postings = labelled.select(*columns, explode("prefix").alias("key"))
    key_flags = postings.groupBy("key").agg(
        expr("min(component) < max(component) AS mixed")
    )
    mixed_keys = materialize_summary(
        key_flags.filter("mixed").select("key"), "mixed-lists"
    )
    members = materialize_summary(
        lookup(postings, mixed_keys, ["key"], "semi")
        .groupBy(columns)
        .agg(collect_list("key").alias("prefix")),
        "members",
    )
    component_sizes = members.groupBy("component").agg(F.sum("weight").alias("total"))
    large_components = materialize_summary(
        component_sizes.filter(col("total") > minhash.block_bytes), "large"
    )
    group_key_expr = "named_struct('id', nvl2(total, component, home), 'linked', total IS NOT NULL) AS side"
    return compact_for_write(
        lookup(members, large_components, ["component"], "left")
        .join(candidates.select("doc_id", "home", "n_shingles", "text"), "doc_id")
        .selectExpr(
            "doc_id",
            "component",
            "weight",
            "prefix",
            "n_shingles",
            "text",
            group_key_expr,
        )
    )


@stored
def _within_reach(members: DataFrame, minhash: MinHash) -> DataFrame:
    """Restrict each member's prefix to the posting lists with a document of compatible size.

    Sets of ``m`` and ``n`` shingles need an overlap of ``(m + n) t / (1 + t)`` to have similarity
    ``t``. Shingles unique to one member cannot be part of that overlap, so the more a document has,
    the lower its ``reach``, the size of its largest possible match.
    """
    doc_shingles = members.select("doc_id", "text").mapInArrow(
        partial(_shingle_batches, minhash), "doc_id bigint, shingle bigint"
    )
    doc_frequencies = doc_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n")
    )
    unique_counts = (
        doc_frequencies.filter("n = 1")
        .groupBy("doc_id")
        .agg(count("*").alias("private"))
    )
    # Round up, since overestimating the size bound cannot drop a match.
    factor_ppm = math.ceil(10**6 * (1 + 1 / Fraction(minhash.similarity)))
    max_size_expr = f"(n_shingles - coalesce(private, 0)) * {factor_ppm} div 1000000 - n_shingles AS reach"
    doc_bounds = members.join(unique_counts, "doc_id", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "prefix",
        max_size_expr,
        "if(side.linked, component, NULL) AS large",
    )
    doc_bounds = materialize_summary(doc_bounds, "reaches")
    postings = doc_bounds.withColumn("key", explode("prefix")).drop("prefix")

    # A list's only large component needs no self-join, so it is checked against the rest only.
    key_bounds = postings.groupBy("key").agg(
        expr("min(n_shingles) AS smallest"),
        expr("max(reach) AS farthest"),
        expr("max(reach) FILTER (WHERE large IS NULL) AS farthest_of_rest"),
        expr("if(min(large) = max(large), min(large), NULL) AS only_large"),
    )
    prefixes = (
        lookup(postings, materialize_summary(key_bounds, "bounds"), ["key"])
        .filter("smallest <= reach")
        .filter("n_shingles <= if(large = only_large, farthest_of_rest, farthest)")
        .groupBy("doc_id")
        .agg(collect_list("key").alias("prefix"))
    )
    return compact_for_write(members.drop("prefix").join(prefixes, "doc_id"))


def _block_group_key(id_col: str) -> Column:
    return struct(col(id_col).alias("id"), lit(False).alias("linked"))


def _pilot_group_pairs(members: DataFrame) -> DataFrame:
    """Pair each ``home`` group with itself and with the lowest group that has it in ``heads``."""
    groups = (
        members.select("home", explode("heads").alias("head"))
        .groupBy("head")
        .agg(F.min("home").alias("first"), expr("count_if(home = head) AS n"))
        .filter("n > 0")
    )
    pairs = groups.selectExpr(
        "*", "explode(array_distinct(array(first, head))) AS pilot"
    )
    return (
        pairs.filter("pilot < head OR n > 1")
        .select(_block_group_key("pilot"), _block_group_key("head"))
        .toDF("a", "b")
    )


def _all_group_pairs(members: DataFrame) -> DataFrame:
    """Return all block group pairs where documents of different components share a posting list."""
    postings = members.select(explode("prefix").alias("key"), "side", "component")
    has_multiple_components = expr("min(component) < max(component) AS several")
    sides = materialize_summary(
        postings.groupBy("key", "side").agg(has_multiple_components), "sides"
    )
    pairs = sides.toDF("key", "a", "several").join(
        sides.selectExpr("key", "side AS b"), "key"
    )
    return pairs.filter("a < b OR a = b AND several").select("a", "b").distinct()


@stored
def _join_blocks(
    members: DataFrame, sides: DataFrame, minhash: MinHash, pilots_only: bool
) -> DataFrame:
    """Return the edges found by joining each block of group ``b`` to the blocks of group ``a``.

    With ``pilots_only``, only the first block of ``a`` is used.
    """
    num_blocks = ceil(F.sum("weight") / minhash.block_bytes).alias("blocks")
    block_counts = materialize_summary(members.groupBy("side").agg(num_blocks), "sizes")
    blocked_docs = lookup(members, block_counts, ["side"]).withColumn(
        "block", pmod(xxhash64("doc_id", lit("block")), "blocks")
    )
    last_a_block_expr = "0L" if pilots_only else "if(a = b, j, a_blocks - 1)"
    slots = (
        sides.join(block_counts.toDF("a", "a_blocks"), "a")
        .join(block_counts.toDF("b", "b_blocks"), "b")
        .withColumn("j", expr("explode(sequence(0L, b_blocks - 1))"))
        .withColumn("i", expr(f"explode(sequence(0L, {last_a_block_expr}))"))
        .selectExpr("*", "stack(2, a, i, false, b, j, true) AS (side, block, probes)")
        .filter("probes OR a != b OR i != j")
        .selectExpr("xxhash64(a, i, b, j) AS tile", "side", "block", "probes")
    )
    tiles = _replicate_to_slots(
        blocked_docs, materialize_summary(slots, "seats")
    ).select("tile", "probes", "doc_id", "component", "prefix", "text")
    links = tiles.groupBy("tile").applyInArrow(
        lambda tile: _link_similar_documents(minhash, tile), "a long, b long"
    )
    return compact_for_write(links)


def _replicate_to_slots(blocked_docs: DataFrame, slots: DataFrame) -> DataFrame:
    """Replicate each document once per slot (tile assignment) of its block.

    A pilot block has a slot for every block in its group, which skews the join. To keep one task
    from writing all of these copies, the join key is salted: ``n`` slots are spread over
    ``sqrt(n)`` salt values (``lane``), and the block is first replicated once per salt value.
    """
    block_keys = ["side", "block"]
    skewed_blocks = (
        slots.groupBy(block_keys).count().filter(col("count") > _MAX_SLOTS_PER_LANE)
    )
    salt_counts = materialize_summary(
        skewed_blocks.selectExpr(*block_keys, "ceil(sqrt(count)) AS lanes"), "lanes"
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        return lookup(df, salt_counts, block_keys, "left").fillna({"lanes": 1})

    salted_docs = with_salt_count(blocked_docs).withColumn(
        "lane", expr("explode(sequence(0L, lanes - 1))")
    )
    salted_slots = with_salt_count(slots).withColumn("lane", pmod("tile", "lanes"))
    return salted_docs.drop("lanes").join(
        salted_slots.drop("lanes"), [*block_keys, "lane"]
    )


def _sketch_batches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = [minhash.shingles(text) for text in chunk["text"].to_pylist()]
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": matrix_to_list_array(
                    np.array([minhash.signature(shingles) for shingles in shingle_sets])
                ),
            }
        )


def _shingle_batches(
    minhash: MinHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingle_sets = [minhash.shingles(text) for text in chunk["text"].to_pylist()]
        doc_ids = np.repeat(
            chunk["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        yield pa.record_batch(
            {"doc_id": doc_ids, "shingle": np.concatenate(shingle_sets).view(np.int64)}
        )


def _link_similar_documents(minhash: MinHash, tile: pa.Table) -> pa.Table:
    """Compare each probe document with the preceding documents in the tile and merge matches.

    Returns an edge from each merged component to the lowest component id it is connected to.
    """
    docs = tile.sort_by([("probes", "ascending"), ("doc_id", "ascending")]).to_pylist()
    shingle_sets = [minhash.shingles(doc["text"]) for doc in docs]
    signatures = np.array([minhash.signature(shingles) for shingles in shingle_sets])
    initial_components = np.array([doc["component"] for doc in docs])
    components = initial_components.copy()
    threshold = minhash.match_threshold()

    inverted_index = defaultdict(list)
    for i, doc in enumerate(docs):
        if doc["probes"]:
            candidates = np.fromiter(
                set().union(*(inverted_index[key] for key in doc["prefix"])), np.intp
            )
            candidates = candidates[components[candidates] != components[i]]
            collisions = np.count_nonzero(
                signatures[candidates] == signatures[i], axis=1
            )
            ranked_indices = np.argsort(-collisions)[
                : np.count_nonzero(collisions >= threshold)
            ]
            for j in candidates[ranked_indices]:
                is_disconnected = components[j] != components[i]
                if is_disconnected and minhash.similar(
                    shingle_sets[i], shingle_sets[j]
                ):
                    min_id, max_id = sorted(components[[i, j]])
                    components[components == max_id] = min_id
        for key in doc["prefix"]:
            inverted_index[key].append(i)
    merged_ids, first_indices = np.unique(
        initial_components[initial_components != components], return_index=True
    )
    return pa.table(
        {
            "a": merged_ids,
            "b": components[initial_components != components][first_indices],
        }
    )
