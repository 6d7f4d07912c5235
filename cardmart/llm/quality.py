"""Document quality classifier trained with co-training (Blum and Mitchell, 1998).

The content view uses bag-of-words features. The metadata view uses only the source, declared
attributes and layout. In each round, each view's classifier scores all unlabelled documents and
passes its most confident predictions to the other as pseudo-labels. Finally, both classifiers are
calibrated on held-out ground-truth labels and combined.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, greatest, lit, pmod, xxhash64

from cardmart.llm.arrays import (
    hash_words,
    matrix_to_list_array,
    group_indices_and_positions,
    mix64,
    iter_text_chunks,
)
from cardmart.llm.corpus import stored, text_bytes
from cardmart.llm.training import (
    to_binary_labels,
    fit_logistic,
    compute_logits,
    sigmoid,
)
from cardmart.session import materialize, repartition_small_scan

VIEWS = ("content", "metadata")

_WORD_BINS = 256
_ENDING_BINS = 128
_ORIGIN_BINS = 16
_RIDGE_PENALTIES = {"content": 0.03, "metadata": 0.03}
_NUM_FOLDS = 4
_BYTE_CLASSES = [
    list(chars.encode())
    for chars in (
        string.ascii_uppercase,
        string.digits,
        string.whitespace,
        ".,",
        string.punctuation.translate(str.maketrans("", "", ".,")),
    )
]


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. Classifiers fit at most ``sample_rows`` labelled rows plus pseudo-labels.

    In each of the ``exchanges`` rounds, a view pseudo-labels at most ``handed_rows`` rows, stratified
    by the true class distribution. Each needs a predicted probability of at least ``confidence``.
    """

    sample_rows: int = 6000
    exchanges: int = 3
    handed_rows: int = 500
    confidence: float = 0.9


@dataclass(frozen=True)
class QualityModel:
    """Calibrated weights per view, ensemble weights, and the number of pseudo-labels each view received."""

    views: dict[str, np.ndarray]
    combination: np.ndarray
    pseudo_labels: dict[str, int]


@stored
def quality_scores(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> DataFrame:
    """Return ``doc_id`` with ``score``, ``content_score`` and ``metadata_score`` in [0, 1] per input row.

    ``docs`` must have ``text``, ``lang``, ``source`` and ``n_chars``; ``labels`` must have ``doc_id``
    and ``quality``. Null text is treated as empty, a null size as 0, and a null source or language
    as a regular category. Identical rows get identical scores. With no labels every score is 0.5,
    and with a single class all scores are close to that class.
    """
    features_df = extract_features(docs).join(
        to_binary_labels(labels, "quality"), "doc_id", "left"
    )
    features_df = materialize(features_df, "views")
    return apply_model(features_df, co_train(features_df, settings))


def extract_features(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, both feature views, and a hash ``key`` shared by duplicate rows."""
    num_bins = lit(_ORIGIN_BINS)
    origin_cols = (
        pmod(xxhash64(name), num_bins).alias(name) for name in ("source", "lang")
    )
    input_df = docs.select(
        col("doc_id").cast("bigint"),
        xxhash64("text", "source", "lang", "n_chars").alias("key"),
        greatest(col("n_chars").cast("bigint"), lit(0)).alias("n_chars"),
        text_bytes(),
        *origin_cols,
    )
    schema = "doc_id bigint, key bigint, content binary, metadata array<float>"
    return repartition_small_scan(input_df).mapInArrow(_featurize_batches, schema)


def co_train(
    features_df: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> QualityModel:
    """Train on the output of ``extract_features`` plus a ``label`` column that is null if unlabelled."""
    labelled_df = (
        features_df.filter("label IS NOT NULL")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
    )
    sample = _collect_features(
        features_df, labelled_df.orderBy("key").limit(settings.sample_rows)
    )
    y_true = sample["label"].to_numpy()
    train_sets = {view: (_to_feature_matrix(sample, view), y_true) for view in VIEWS}

    used_keys = np.zeros(0, np.int64)
    for _ in range(settings.exchanges if len(set(y_true)) == 2 else 0):
        weights = {
            view: fit_logistic(*train_sets[view], _RIDGE_PENALTIES[view])
            for view in VIEWS
        }
        pseudo_labelled = _collect_features(
            features_df,
            _select_pseudo_labels(
                features_df, weights, used_keys, y_true.mean(), settings
            ),
        )
        used_keys = np.append(used_keys, pseudo_labelled["key"].to_numpy())
        for view, (features, targets) in train_sets.items():
            new_examples = pseudo_labelled.filter(
                pseudo_labelled["teacher"].to_numpy() != view
            )
            train_sets[view] = (
                np.concatenate([features, _to_feature_matrix(new_examples, view)]),
                np.concatenate([targets, new_examples["label"].to_numpy()]),
            )

    fitted = {
        view: _fit_calibrated(*train_sets[view], len(y_true), _RIDGE_PENALTIES[view])
        for view in VIEWS
    }
    return QualityModel(
        {view: weights for view, (weights, _) in fitted.items()},
        fit_logistic(
            np.column_stack([logits for _, logits in fitted.values()]), y_true, 1.0
        ),
        {view: len(targets) - len(y_true) for view, (_, targets) in train_sets.items()},
    )


def apply_model(features_df: DataFrame, model: QualityModel) -> DataFrame:
    """Score the output of ``extract_features``."""
    schema = "doc_id bigint, score double, content_score double, metadata_score double"
    return features_df.select("doc_id", *VIEWS).mapInArrow(
        partial(_score_batches, model), schema
    )


def _collect_features(features_df: DataFrame, keys_df: DataFrame) -> pa.Table:
    """Collect the features for a bounded set of keys to the driver, in deterministic order."""
    matched_df = (
        features_df.select("key", *VIEWS).join(broadcast(keys_df), "key").distinct()
    )
    return matched_df.toArrow().sort_by(
        [(name, "ascending") for name in keys_df.columns]
    )


def _select_pseudo_labels(
    features_df: DataFrame,
    weights: dict[str, np.ndarray],
    handed: np.ndarray,
    positive_rate: float,
    settings: CoTrainingConfig,
) -> DataFrame:
    """Return each view's next pseudo-labels as ``key``, ``label`` and ``teacher``, skipping ``handed`` keys."""
    unlabelled_df = features_df.filter("label IS NULL").select("key", *VIEWS)
    schema = "key bigint, content double, metadata double"
    logits_df = unlabelled_df.mapInArrow(
        partial(_predict_log_odds, weights, handed), schema
    )
    logits_df = materialize(logits_df.dropDuplicates(["key"]), "odds")

    def select_most_confident(view: str, label: int, prior: float) -> DataFrame:
        margin = F.round(col(view) * (2 * label - 1), 6)
        confident_df = logits_df.filter(1 / (1 + exp(-margin)) >= settings.confidence)
        top_df = confident_df.orderBy(margin.desc(), "key").limit(
            round(settings.handed_rows * prior)
        )
        return top_df.select(
            "key", lit(label).alias("label"), lit(view).alias("teacher")
        )

    priors = (1 - positive_rate, positive_rate)
    selected_dfs = (
        select_most_confident(view, label, prior)
        for view in VIEWS
        for label, prior in enumerate(priors)
    )
    return reduce(DataFrame.union, selected_dfs)


def _fit_calibrated(
    features: np.ndarray, targets: np.ndarray, n_true: int, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return Platt-scaled weights and out-of-fold logits for the first ``n_true`` (ground-truth) rows."""
    oof_logits = np.zeros((n_true, 1))
    for fold in range(_NUM_FOLDS):
        holdout = np.arange(fold, n_true, _NUM_FOLDS)
        weights = fit_logistic(
            np.delete(features, holdout, 0), np.delete(targets, holdout), ridge
        )
        oof_logits[holdout, 0] = compute_logits(features[holdout], weights)
    scaling = fit_logistic(oof_logits, targets[:n_true], 1.0)
    weights = fit_logistic(features, targets, ridge) * scaling[0]
    weights[-1] += scaling[1]
    return weights, compute_logits(oof_logits, scaling)


def _to_feature_matrix(table: pa.Table | pa.RecordBatch, view: str) -> np.ndarray:
    if view == "content":
        packed = np.frombuffer(b"".join(table[view].to_pylist()), np.uint8)
        return packed.reshape(-1, _WORD_BINS + _ENDING_BINS + 1) / np.float32(255)
    values = pc.list_flatten(table[view]).to_numpy()
    return values.reshape(-1, len(_BYTE_CLASSES) + 5 + 2 * _ORIGIN_BINS)


def _content_features(texts: list[bytes]) -> np.ndarray:
    """Return square-root frequencies of hashed words, hashed suffixes and consecutive repeats, as uint8."""
    words = [text.split() for text in texts]
    hashes, counts = hash_words(words)
    row_indices, positions = group_indices_and_positions(counts)
    joined = np.frombuffer(
        b"".join(b" ".join(text) + b" " for text in words if text), np.uint8
    )
    word_ends = np.flatnonzero(joined == ord(" "))
    suffix_hashes = mix64(
        joined[word_ends - 2].astype(np.uint64) << 8 | joined[word_ends - 1]
    )
    is_repeat = (hashes == np.roll(hashes, 1)) & (positions > 0)

    def build_histogram(values: np.ndarray, num_bins: int) -> np.ndarray:
        flat_indices = row_indices * num_bins + (values % num_bins).astype(np.int64)
        return np.bincount(flat_indices, minlength=len(texts) * num_bins).reshape(
            -1, num_bins
        )

    histograms = [
        build_histogram(hashes, _WORD_BINS),
        build_histogram(suffix_hashes, _ENDING_BINS),
    ]
    totals = np.column_stack(
        [*histograms, np.bincount(row_indices[is_repeat], minlength=len(texts))]
    )
    return np.rint(255 * np.sqrt(totals / np.maximum(counts, 1)[:, None])).astype(
        np.uint8
    )


def _layout_features(text: bytes, compressor: zstandard.ZstdCompressor) -> list[float]:
    """Return byte-class frequencies, line statistics and the compression ratio of a document."""
    size = max(len(text), 1)
    histogram = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = text.splitlines() or [b""]
    return [
        *(np.sqrt(histogram[byte_class].sum() / size) for byte_class in _BYTE_CLASSES),
        np.log(size / len(lines)) / 10,
        sum(line.endswith((b".", b"?", b'"')) for line in lines) / len(lines),
        len(set(lines)) / len(lines),
        min(len(compressor.compress(text)) / size, 1),
    ]


def _featurize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compressor = zstandard.ZstdCompressor(level=1)
    # Scale down so regularization keeps source and language effects near zero unless many labels support them.
    one_hot = np.eye(_ORIGIN_BINS) / 10
    for chunk in iter_text_chunks(batches):
        texts = chunk["text"].to_pylist()
        metadata = np.column_stack(
            [
                [_layout_features(text, compressor) for text in texts],
                np.log1p(chunk["n_chars"].to_numpy()) / 10,
                one_hot[chunk["source"].to_numpy()],
                one_hot[chunk["lang"].to_numpy()],
            ]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "key": chunk["key"],
                "content": [row.tobytes() for row in _content_features(texts)],
                "metadata": matrix_to_list_array(metadata.astype(np.float32)),
            }
        )


def _predict_log_odds(
    weights: dict[str, np.ndarray],
    handed: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        candidates = batch.filter(~np.isin(batch["key"].to_numpy(), handed))
        logits = {
            view: compute_logits(_to_feature_matrix(candidates, view), weights[view])
            for view in VIEWS
        }
        yield pa.record_batch({"key": candidates["key"], **logits})


def _score_batches(
    model: QualityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = {
            view: compute_logits(_to_feature_matrix(batch, view), model.views[view])
            for view in VIEWS
        }
        combined = compute_logits(
            np.column_stack(list(logits.values())), model.combination
        )
        scores = {f"{view}_score": sigmoid(values) for view, values in logits.items()}
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": sigmoid(combined), **scores}
        )
