"""Language identification by Bayesian fusion of four kinds of evidence.

The posterior of a language is the product of

- the likelihood of the text under that language's byte trigram model;
- the likelihood of the language declared in the markup;
- the likelihood of the URL's top-level domain (TLD), if it is a country code;
- a prior estimated from the other pages of the same host, with hierarchical smoothing from host
  to domain to TLD to the whole corpus.

The text likelihood dominates for long texts, and the other evidence disambiguates short ones. An
extra class, ``und``, has a uniform trigram distribution and is predicted if no known language fits.
"""

import string
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    btrim,
    coalesce,
    col,
    count_distinct,
    create_map,
    element_at,
    exp,
    greatest,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring_index,
    transform,
    try_divide,
    when,
    zip_with,
)

from cardmart.llm.arrays import sum_by_group, matrix_to_list_array, iter_text_chunks
from cardmart.llm.corpus import row_key, text_bytes, exclude_keys
from cardmart.operators.joins import lookup
from cardmart.session import materialize, materialize_summary, repartition_small_scan

UNDETERMINED = "und"

# Primary language of selected country-code TLDs.
COUNTRY_LANGUAGES = {
    "ar": "es",
    "at": "de",
    "au": "en",
    "br": "pt",
    "cl": "es",
    "cn": "zh",
    "cz": "cs",
    "de": "de",
    "dk": "da",
    "es": "es",
    "fi": "fi",
    "fr": "fr",
    "gr": "el",
    "hu": "hu",
    "ie": "en",
    "it": "it",
    "jp": "ja",
    "kr": "ko",
    "mx": "es",
    "nl": "nl",
    "nz": "en",
    "pl": "pl",
    "pt": "pt",
    "ro": "ro",
    "ru": "ru",
    "se": "sv",
    "tr": "tr",
    "ua": "uk",
    "uk": "en",
    "us": "en",
    "vn": "vi",
}

_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# Caps the model size at 64 MB.
_MAX_LANGUAGES = 256
# Fraction of a text's trigrams that may come from outside its language (names, quotes, noise).
_FOREIGN_SHARE = 0.05
_NON_LETTERS = (string.punctuation + string.digits).encode() + bytes(range(32))
_TO_SPACES = bytes.maketrans(_NON_LETTERS, b" " * len(_NON_LETTERS))
_HOST_LEVELS = ("suffix", "domain", "host")

_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[/!a-z][^<>]*+>)"
    r"|&#?\w{1,8};"
)
_LANG_DECLARATION_PATTERNS = (
    r"(?i)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)",
    r"(?i)<meta\b[^<>]*?content-language[^<>]*?\bcontent\s*=\s*[\"']?([a-z]+)",
)


@dataclass(frozen=True)
class TextModel:
    """Log probability ratios against a uniform distribution, per language and hashed trigram."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray


@dataclass(frozen=True)
class EvidenceWeights:
    """Weights of the non-text evidence.

    ``declared`` and ``country`` multiply the likelihood of the declared language and of the
    country-code TLD's language. ``smoothing`` is the page count at which a host, domain or TLD has
    the same weight as its parent level.
    """

    declared: float = 20.0
    country: float = 5.0
    smoothing: float = 10.0


def fit_text_model(docs: DataFrame) -> TextModel:
    """Fit a trigram model on every ``text`` whose ``lang`` is a language tag, such as ``pt-BR``."""
    labelled = docs.select(_primary_subtag(col("lang")).alias("lang"), text_bytes())
    if labelled.select(count_distinct("lang")).first()[0] > _MAX_LANGUAGES:
        raise ValueError(f"a model can have at most {_MAX_LANGUAGES} languages")
    counts = materialize_summary(
        repartition_small_scan(labelled.filter(col("lang") != UNDETERMINED))
        .mapInArrow(_count_trigrams, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n")),
        "trigrams",
    )
    languages = sorted(row.lang for row in counts.select("lang").distinct().collect())
    language_index = (
        array_position(lit(languages).cast("array<string>"), col("lang")) - 1
    )
    language, feature, n = (
        counts.select(language_index, "feature", "n").toArrow().columns
    )
    count_matrix = np.zeros((len(languages), _NUM_FEATURES))
    count_matrix[language.to_numpy(), feature.to_numpy()] = n.to_numpy()
    ratios = _NUM_FEATURES * count_matrix / count_matrix.sum(axis=1, keepdims=True)
    smoothed = (1 - _FOREIGN_SHARE) * ratios + _FOREIGN_SHARE
    return TextModel(tuple(languages), np.log(smoothed).astype(np.float32))


def identify_page_languages(
    pages: DataFrame, model: TextModel, weights: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Identify the language of each (``page_id``, ``url``, ``html``) row.

    Returns ``page_id`` and the columns added by ``predict_language``. Scripts, styles, comments,
    navigation and footers are stripped from the text. A null or malformed URL has no host.
    """
    html = col("html").cast("string")
    url = col("url").cast("string")
    declared = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    )
    evidence = pages.select(
        col("page_id").cast("bigint").alias("key"),
        regexp_replace(html, _BOILERPLATE_PATTERN, " ").alias("text"),
        coalesce(*declared).alias("declared"),
        regexp_extract(url, r"^\s*(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:\s]*)", 1).alias(
            "host"
        ),
    )
    return predict_language(evidence, model, weights).withColumnRenamed(
        "key", "page_id"
    )


def identify_document_languages(
    docs: DataFrame, model: TextModel, weights: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Identify each document's language, using ``lang`` as declared and ``source`` as the host."""
    predictions = predict_language(_build_document_evidence(docs), model, weights)
    return predictions.select("key.doc_id", *predictions.columns[1:])


def filter_by_language(
    docs: DataFrame,
    model: TextModel,
    languages: Collection[str] | None = None,
    min_confidence: float = 0.5,
    weights: EvidenceWeights = EvidenceWeights(),
) -> DataFrame:
    """Keep the documents in one of ``languages``, which defaults to all of the model's languages.

    Rows are returned unchanged and classified individually as in ``identify_document_languages``,
    except that rows with the same id and text are all dropped if any of them is rejected. A model
    with no languages cannot classify anything, so every row is kept.
    """
    if not model.languages:
        return docs
    is_target_language = col("language").isin(
        list(model.languages if languages is None else languages)
    )
    is_accepted = is_target_language & (col("confidence") >= min_confidence)
    rejected = predict_language(_build_document_evidence(docs), model, weights).filter(
        ~is_accepted
    )
    return exclude_keys(docs, row_key(docs), rejected.select("key"))


def predict_language(
    evidence: DataFrame, model: TextModel, weights: EvidenceWeights = EvidenceWeights()
) -> DataFrame:
    """Predict the language of each (``key``, ``text``, ``declared``, ``host``) row.

    Returns one row per input row with its ``key``, the most likely ``language``, its posterior as
    ``confidence``, the text-only prediction ``text_language``, ``declared`` and ``host``. Null or
    unknown declarations and hosts are ignored. A text without letters is ``und`` with confidence 1
    and does not contribute to any prior. Ties are broken alphabetically.
    """
    label_names = [*model.languages, UNDETERMINED]
    labels = lit(label_names)
    likelihoods = _with_likelihoods(evidence, model, weights, labels)
    host_votes, global_prior = _aggregate_votes_by_host(likelihoods, len(label_names))

    prior = lit(global_prior)
    for level in _HOST_LEVELS:
        prior = _dirichlet_smooth(col(f"{level}_votes"), prior, weights.smoothing)
    posteriors = lookup(likelihoods, host_votes, ["host"], "left").withColumn(
        "posterior", zip_with("vote", prior, lambda vote, prior_prob: vote * prior_prob)
    )

    def argmax_label(scores_col: str) -> Column:
        max_position = array_position(scores_col, array_max(scores_col)).cast("int")
        return when(col("has_letters"), element_at(labels, max_position)).otherwise(
            UNDETERMINED
        )

    confidence = try_divide(array_max("posterior"), _array_sum(col("posterior")))
    return posteriors.select(
        "key",
        argmax_label("posterior").alias("language"),
        coalesce(confidence, lit(1.0)).alias("confidence"),
        argmax_label("text_scores").alias("text_language"),
        "declared",
        "host",
    )


def _build_document_evidence(docs: DataFrame) -> DataFrame:
    evidence = docs.select(row_key(docs), "text", "lang", "source")
    return evidence.toDF("key", "text", "declared", "host")


def _primary_subtag(tag: Column) -> Column:
    code = regexp_extract(lower(tag.cast("string")), r"^\s*([a-z]{2,3})(?![a-z])", 1)
    return nullif(code, lit(""))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _normalize_array(values: Column) -> Column:
    """Divide each element of an array by the array's sum."""
    return aggregate(
        values,
        lit(0.0),
        lambda acc, x: acc + x,
        lambda total: transform(values, lambda x: x / total),
    )


def _with_likelihoods(
    evidence: DataFrame, model: TextModel, weights: EvidenceWeights, labels: Column
) -> DataFrame:
    """Add the host hierarchy columns and ``vote``, the row's likelihoods normalized to sum to 1."""
    host = nullif(btrim(lower(col("host").cast("string")), lit(". ")), lit(""))
    declared = _primary_subtag(col("declared"))
    texts = evidence.select(
        "key", declared.alias("declared"), host.alias("host"), text_bytes()
    )
    ratios = evidence.sparkSession.sparkContext.broadcast(model.log_ratios)
    scored = repartition_small_scan(texts).mapInArrow(
        partial(_score_texts, ratios),
        f"key {texts.schema['key'].dataType.simpleString()}, declared string, host string, "
        "has_letters boolean, text_scores array<double>",
    )

    tld_languages = create_map(
        *(lit(code) for pair in COUNTRY_LANGUAGES.items() for code in pair)
    )

    def likelihood(language: Column, text_score: Column) -> Column:
        declared_factor = when(language == col("declared"), weights.declared).otherwise(
            1.0
        )
        country_factor = when(
            language == tld_languages[col("suffix")], weights.country
        ).otherwise(1.0)
        return exp(text_score) * declared_factor * country_factor

    likelihoods = scored.withColumns(
        {
            "suffix": substring_index("host", ".", -1),
            "domain": regexp_extract(
                "host", r"[^.]+(?:\.(?:ac|co|com|edu|gov|net|org)\.\w\w|\.[^.]+)?$", 0
            ),
        }
    ).withColumn("vote", zip_with(labels, "text_scores", likelihood))
    vote_weight = col("has_letters").cast("double")
    vote = transform(_normalize_array(col("vote")), lambda prob: prob * vote_weight)
    return materialize(likelihoods.withColumn("vote", vote), "likelihoods")


def _aggregate_votes_by_host(
    likelihoods: DataFrame, num_labels: int
) -> tuple[DataFrame, list[float]]:
    """Return each host's vote totals at host, domain and TLD level, and the corpus-wide prior."""

    def sum_elementwise(column: str) -> Column:
        return array(*(F.sum(col(column)[index]) for index in range(num_labels)))

    hosts = likelihoods.groupBy(*_HOST_LEVELS).agg(
        sum_elementwise("vote").alias("host_votes")
    )
    hosts = materialize_summary(hosts, "hosts")
    global_votes = (
        np.array(
            [
                total or 0
                for total in hosts.select(sum_elementwise("host_votes")).first()[0]
            ]
        )
        + 1
    )
    result = hosts
    for level in ("suffix", "domain"):
        totals = hosts.groupBy(level).agg(
            sum_elementwise("host_votes").alias(f"{level}_votes")
        )
        result = lookup(
            result, materialize_summary(totals, level), [level], probe=hosts
        )
    level_votes = materialize_summary(result.drop("suffix", "domain"), "host-levels")
    return level_votes, (global_votes / global_votes.sum()).tolist()


def _dirichlet_smooth(votes: Column, parent_prior: Column, smoothing: float) -> Column:
    """Return the leave-one-out posterior mean under a Dirichlet centred on ``parent_prior``."""
    other_votes = zip_with(
        coalesce(votes, "vote"),
        "vote",
        lambda total, row_vote: greatest(total - row_vote, lit(0.0)),
    )
    return aggregate(
        other_votes,
        lit(float(smoothing)),
        lambda acc, x: acc + x,
        lambda total: zip_with(
            other_votes, parent_prior, lambda n, prob: (n + smoothing * prob) / total
        ),
    )


def _hash_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated byte trigram hashes of the texts' letters and the count per text."""
    lowered = (text.decode(errors="replace").lower().encode() for text in texts)
    normalized = [b" ".join(text.translate(_TO_SPACES).split()) for text in lowered]
    counts = np.array([len(text) for text in normalized])
    padded = np.frombuffer(b" " + b"  ".join(normalized) + b"   ", np.uint8).astype(
        np.uint32
    )
    codes = padded[:-2] << 16 | padded[1:-1] << 8 | padded[2:]
    end_offsets = np.cumsum(counts + 2)
    valid_codes = np.delete(codes, np.concatenate([end_offsets - 2, end_offsets - 1]))
    return (valid_codes * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)).astype(
        np.intp
    ), counts


def _count_trigrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for chunk in iter_text_chunks(batches, 1 << 20):
        texts_by_language = {}
        for language, text in zip(chunk["lang"].to_pylist(), chunk["text"].to_pylist()):
            texts_by_language.setdefault(language, []).append(text)
        for language, texts in texts_by_language.items():
            counts = np.bincount(_hash_trigrams(texts)[0], minlength=_NUM_FEATURES)
            totals[language] = totals.get(language, 0) + counts
    for language, counts in totals.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "n": counts[features],
            }
        )


def _score_texts(
    ratios: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each text's log-likelihoods relative to its maximum.

    Scores are divided by 3 because each byte appears in three trigrams.
    """
    for chunk in iter_text_chunks(batches):
        features, counts = _hash_trigrams(chunk["text"].to_pylist())
        sums = [
            sum_by_group(log_ratios[features], counts) for log_ratios in ratios.value
        ]
        scores = np.column_stack([*sums, np.zeros(len(counts))]) / 3
        scores -= scores.max(axis=1, keepdims=True)
        yield (
            chunk.drop_columns("text")
            .append_column("has_letters", pa.array(counts > 0))
            .append_column("text_scores", matrix_to_list_array(scores))
        )
