"""Score toxicity by compression distance.

One zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a
document is compressed with both, and its gain is the number of bytes saved by the toxic dictionary.
The gain threshold for a toxic window and the resulting probability are calibrated on all labelled
documents. Calibration also weighs total gain against document length, so a word that occasionally
appears in non-toxic text only matters when it occurs often.

Two steps keep spurious matches from masking the few informative words. First, text is encoded as
terms before compression: each word and each of its stems is hashed to eight bytes, so a substring
in the middle of a harmless word cannot match. Second, the dictionaries are built from the terms
that discriminate between the classes, because the most frequent strings are common to both.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    exp,
    lit,
    log2,
    pmod,
    sign,
    when,
    xxhash64,
)

from cardmart.llm.arrays import (
    hash_words,
    group_indices_and_positions,
    mix64,
    iter_text_chunks,
    tokenize,
    hash_windows,
)
from cardmart.llm.corpus import text_bytes
from cardmart.llm.training import (
    to_binary_labels,
    fit_logistic,
    log_loss,
    compute_logits,
)
from cardmart.session import materialize, repartition_small_scan

_STEM_BYTES = np.arange(4, 9, dtype=np.uint64)
_WINDOW_TERMS = 48
# zstandard stores a block uncompressed unless it shrinks by a margin. Zero padding provides that.
_SLACK_TERMS = 8
_NUM_FOLDS = 5
_MAX_TERMS = 4096
# A term must be at least this many times more frequent in a class to be indicative of it.
_MIN_FREQUENCY_RATIO = 5
_LEVELS_PER_DOUBLING = 4
_FEATURE_COLUMNS = ("best_gain", "second_gain", "total_gain", "n_windows")


@dataclass(frozen=True)
class CompressionDictionaries:
    """(toxic, non-toxic) dictionary pairs: one per held-out fold, then one trained on all folds.

    Training texts are scored out of fold to avoid leakage, so their gains are comparable to those
    of unseen texts. ``folds`` maps the hash of each training text to its fold.
    """

    pairs: tuple[tuple[bytes, bytes], ...]
    folds: Mapping[int, int]


@dataclass(frozen=True)
class Calibration:
    """The log-scale gain threshold for a toxic window and the document-level logistic weights."""

    threshold: float
    weights: tuple[float, ...]

    def score(self) -> Column:
        """Return the probability that a row from ``compute_compression_gains`` is toxic."""
        best, second, total, length = _levels()
        w_best_flag, w_second_flag, w_best, w_total, w_length, intercept = self.weights
        logit = (
            w_best_flag * (best >= self.threshold).cast("double")
            + w_second_flag * (second >= self.threshold).cast("double")
            + w_best * best
            + w_total * total
            + w_length * length * sign(best)
            + intercept
        )
        return 1 / (1 + exp(-logit))


def compute_toxicity_scores(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = 1 << 23
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the gain features for each input row.

    ``labels`` has columns ``doc_id`` and ``toxic``. The dictionaries are trained on a sample of at
    most ``sample_bytes`` per class. A score depends only on the full text, so identical texts get
    the same score. Null or empty text has no windows and scores the same as any text with no gains.
    With no labels every score is 0.5; with a single class all scores are close to that class.
    """
    labels = materialize(to_binary_labels(labels, "toxic"), "labels")
    dictionaries = train_dictionaries(docs, labels, sample_bytes)
    gains = materialize(compute_compression_gains(docs, dictionaries), "gains")
    score = calibrate(gains, labels).score().alias("score")
    return gains.select("doc_id", score, *_FEATURE_COLUMNS)


def train_dictionaries(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> CompressionDictionaries:
    """Train the dictionaries on a sample of labelled documents, skipping near-duplicates."""
    term_sets = []
    classes = []
    folds = {}
    seen_hashes = set()
    for text, label in _sample_labeled_texts(docs, labels, sample_bytes):
        terms, _ = _extract_terms([text])
        sketch = np.sort(hash_windows(terms, range(16)))[:4].tolist()
        if len(seen_hashes.intersection(sketch)) < 2:
            folds[xxhash.xxh3_64_intdigest(text)] = len(classes) % _NUM_FOLDS
            term_sets.append(np.unique_counts(terms).values)
            classes.append(label)
        seen_hashes.update(sketch)

    vocabulary, counts = np.unique_counts(
        np.concatenate([np.zeros(0, np.uint64), *term_sets])
    )
    vocabulary = np.append(vocabulary[counts > 1], np.uint64(2**64 - 1))
    vocab_indices = (vocabulary.searchsorted(terms) for terms in term_sets)
    doc_term_ids = [
        indices[vocabulary[indices] == terms]
        for indices, terms in zip(vocab_indices, term_sets)
    ]

    def train_pair(held_out_fold: int) -> tuple[bytes, bytes]:
        train_docs = [
            (terms, classes[i])
            for i, terms in enumerate(doc_term_ids)
            if i % _NUM_FOLDS != held_out_fold
        ]
        non_toxic, toxic = (
            [terms for terms, label in train_docs if label == target]
            for target in (0, 1)
        )
        return _build_dictionary_content(
            vocabulary, toxic, non_toxic
        ), _build_dictionary_content(vocabulary, non_toxic, toxic)

    return CompressionDictionaries(
        tuple(train_pair(fold) for fold in range(_NUM_FOLDS + 1)), folds
    )


def compute_compression_gains(
    docs: DataFrame, dictionaries: CompressionDictionaries
) -> DataFrame:
    """Return ``doc_id``, the top two window gains, the total gain and ``n_windows`` for each row.

    A window that compresses better with the non-toxic dictionary has a gain of 0.
    """
    texts = repartition_small_scan(
        docs.select(col("doc_id").cast("bigint"), text_bytes())
    )
    schema = ", ".join(f"{name} bigint" for name in ("doc_id", *_FEATURE_COLUMNS))
    return texts.mapInArrow(partial(_compute_batch_gains, dictionaries), schema)


def calibrate(gains: DataFrame, labels: DataFrame) -> Calibration:
    """Fit the threshold and weights that maximize the likelihood of the labels.

    Features are bucketed into a few levels, which bounds the number of rows collected.
    """
    bucket_counts = (
        gains.join(labels, "doc_id").groupBy(*_levels(), "label").count().collect()
    )
    best, second, total, length, classes, counts = (
        np.array(sorted(bucket_counts)).reshape(-1, 6).T
    )

    def fit(threshold: float) -> tuple[float, float, list[float]]:
        flags = [best >= threshold, second >= threshold]
        features = np.column_stack([*flags, best, total, length * np.sign(best)])
        weights = fit_logistic(features, classes, 0.1, counts)
        return (
            log_loss(compute_logits(features, weights), classes, counts),
            threshold,
            weights.tolist(),
        )

    thresholds = (level + 1 / _LEVELS_PER_DOUBLING for level in {0, *best.tolist()})
    _, threshold, weights = min(map(fit, thresholds))
    return Calibration(threshold, tuple(weights))


def _levels() -> list[Column]:
    """Return the features from ``compute_compression_gains``, bucketed on a log scale."""
    log_features = (log2(col(name) + 1) for name in _FEATURE_COLUMNS)
    return [
        F.round(feature * _LEVELS_PER_DOUBLING) / _LEVELS_PER_DOUBLING
        for feature in log_features
    ]


def _sample_labeled_texts(
    docs: DataFrame, labels: DataFrame, sample_bytes: int
) -> list[tuple[bytes, int]]:
    """Sample distinct labelled texts by hash bucket, up to ``sample_bytes`` per class."""
    texts = docs.select("doc_id", text_bytes()).withColumn("draw", xxhash64("text"))
    sizes = materialize(
        texts.select(
            "doc_id", "draw", (F.length("text").cast("bigint") + 256).alias("size")
        )
        .join(labels, "doc_id")
        .groupBy("draw")
        .agg(F.max("size").alias("size"), F.max("label").alias("label")),
        "labelled",
    )
    is_sampled = lit(False)
    for label, total_bytes in sizes.groupBy("label").sum("size").collect():
        num_buckets = math.ceil(64 * total_bytes / sample_bytes)
        bucket = when(col("label") == label, pmod("draw", lit(num_buckets)))
        selected_buckets = []
        remaining_bytes = sample_bytes
        for bucket_id, size in sorted(
            sizes.filter(bucket < 128).groupBy(bucket).sum("size").collect()
        ):
            if size <= remaining_bytes:
                selected_buckets.append(bucket_id)
                remaining_bytes -= size
        is_sampled |= bucket.isin(selected_buckets)
    sampled_keys = broadcast(sizes.filter(is_sampled).select("draw", "label"))
    sample = texts.join(sampled_keys, "draw").select("label", "draw", "text").distinct()
    return [(bytes(text), label) for label, _, text in sorted(sample.collect())]


def _build_dictionary_content(
    vocabulary: np.ndarray, target_docs: list[np.ndarray], other_docs: list[np.ndarray]
) -> bytes:
    """Build the target class's dictionary from the term ids of both classes' documents.

    Starts with the terms that are significantly and substantially more frequent in the target
    class. Then greedily adds the most discriminative term for the documents not yet covered, until
    no significant term remains.
    """

    def count_doc_frequencies(documents: list[np.ndarray]) -> np.ndarray:
        terms = np.concatenate([np.zeros(0, int), *documents])
        return np.bincount(terms, minlength=len(vocabulary))

    def rank_significant_terms(documents: list[np.ndarray]) -> np.ndarray:
        target_freqs = count_doc_frequencies(documents)
        candidates = np.flatnonzero(target_freqs > 1)
        llr = _log_likelihood_ratio(
            target_freqs[candidates],
            len(documents),
            other_freqs[candidates],
            len(other_docs),
        )
        meets_ratio = target_freqs[candidates] * len(
            other_docs
        ) >= _MIN_FREQUENCY_RATIO * other_freqs[candidates] * len(documents)
        is_significant = llr > math.log(len(candidates) + 1) + 2
        is_eligible = meets_ratio & is_significant
        return candidates[is_eligible][np.argsort(-llr[is_eligible], kind="stable")]

    other_freqs = count_doc_frequencies(other_docs)
    is_selected = np.zeros(len(vocabulary), bool)
    is_selected[rank_significant_terms(target_docs)[:_MAX_TERMS]] = True
    while is_selected.sum() < _MAX_TERMS:
        target_docs = [terms for terms in target_docs if not is_selected[terms].any()]
        best_term = rank_significant_terms(target_docs)[:1]
        if not len(best_term):
            break
        is_selected[best_term] = True
    return b"\xff" * 8 + vocabulary[is_selected].tobytes() + b"\xff" * 16


def _log_likelihood_ratio(
    target_freqs: np.ndarray, n_target: int, other_freqs: np.ndarray, n_other: int
) -> np.ndarray:
    """Return each term's log-likelihood ratio of per-class frequencies versus a pooled one."""

    def log_likelihood(hits: np.ndarray, total: int) -> np.ndarray:
        return sum(
            n * np.log(np.maximum(n, 1) / max(total, 1)) for n in (hits, total - hits)
        )

    return (
        log_likelihood(target_freqs, n_target)
        + log_likelihood(other_freqs, n_other)
        - log_likelihood(target_freqs + other_freqs, n_target + n_other)
    )


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated terms of all texts and the term count per text."""
    words = [tokenize(text) for text in texts]
    hashes, counts = hash_words(words)
    joined = b"".join(b" ".join(tokens) + b" " for tokens in words if tokens)
    ends = np.flatnonzero(np.frombuffer(joined, np.uint8) == ord(" "))
    sizes = np.diff(ends, prepend=-1) - 1
    prefixes = np.ndarray(len(joined), "<u8", joined + bytes(8), strides=1)[
        ends - sizes
    ]

    stems = prefixes[:, None] & (np.uint64(2**64 - 1) >> 64 - 8 * _STEM_BYTES)
    term_mask = sizes[:, None] >= np.append(_STEM_BYTES.astype(int), 0)
    terms = mix64(mix64(np.column_stack([stems, hashes])[term_mask]))
    term_offsets = np.append(0, np.cumsum(np.count_nonzero(term_mask, axis=1)))
    return terms, np.diff(term_offsets[np.cumsum(counts)], prepend=0)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        window_log=17,
        hash_log=15,
        search_log=2,
        min_match=6,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_sizes(
    compressor: zstandard.ZstdCompressor, windows: np.ndarray
) -> np.ndarray:
    frames = compressor.multi_compress_to_buffer(list(windows)) if len(windows) else []
    return np.array([len(frames[i]) for i in range(len(windows))], np.int64)


def _compute_batch_gains(
    dictionaries: CompressionDictionaries, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    compressors = [tuple(map(_build_compressor, pair)) for pair in dictionaries.pairs]
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].to_pylist()
        terms, counts = _extract_terms(texts)
        n_windows = -(-counts // _WINDOW_TERMS)
        rows, positions = group_indices_and_positions(counts)
        windows = np.zeros((n_windows.sum(), _WINDOW_TERMS), np.uint64)
        window_offsets = np.cumsum(n_windows) - n_windows
        windows.ravel()[window_offsets[rows] * _WINDOW_TERMS + positions] = terms
        windows = np.pad(windows, ((0, 0), (0, _SLACK_TERMS)))

        gain_stats = []
        for text, doc_windows in zip(texts, np.split(windows, np.cumsum(n_windows))):
            pair = compressors[
                dictionaries.folds.get(xxhash.xxh3_64_intdigest(text), -1)
            ]
            toxic_sizes, non_toxic_sizes = (
                _compressed_sizes(compressor, doc_windows) for compressor in pair
            )
            gains = np.maximum(non_toxic_sizes - toxic_sizes, 0).tolist()
            gain_stats.append([*sorted([0, 0, *gains])[-2:], sum(gains)])
        second, best, total = np.array(gain_stats).T
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "best_gain": best,
                "second_gain": second,
                "total_gain": total,
                "n_windows": n_windows,
            }
        )
