"""Temperature mixing of sources, realised as budgeted block permutations.

A source with the token share ``p`` gets a weight proportional to ``p ** exponent``: 1 keeps the
corpus as it is and 0 weighs all sources alike. The exponent is found by bisection.

Documents are hashed into blocks of about equal size. A source is read block by block, in a new
pseudo-random order in each epoch, until it has supplied its share of the budget. Only the blocks'
totals are ever put in order, so a source may be as large as the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnull,
    lit,
    pmod,
    regexp_count,
    struct,
    when,
    xxhash64,
)

from cardmart.llm.corpus import WORD_PATTERN, deduplicate_by_id
from cardmart.operators.joins import lookup
from cardmart.operators.ordering import with_running_totals
from cardmart.session import materialize, materialize_summary


@dataclass(frozen=True)
class MixtureConfig:
    """What a mixture should be like.

    ``budget`` is its size in tokens, by default that of the corpus. ``target_entropy`` is the
    entropy of the weights in bits; without one, the target lies ``flattening`` of the way from the
    corpus's own entropy to that of equal weights. No source is repeated more than ``max_epochs``
    times, and where the two conflict that limit wins over the entropy.
    """

    budget: int | None = None
    target_entropy: float | None = None
    flattening: float = 0.8
    max_epochs: float = 4.0
    block_tokens: int = 1 << 14
    seed: int = 0


def compute_source_weights(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """Per ``source``: its ``source_tokens``, the ``exponent``, its ``weight`` and its ``quota``."""
    quotas = _compute_quotas(_with_sampling_columns(docs, mixture, tokens), mixture)
    return quotas.select("pool.source", "source_tokens", "exponent", "weight", "quota")


def mix_sources(
    docs: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    tokens: Column | None = None,
) -> DataFrame:
    """One row for each time that a document is in the mixture, with all its columns and four more.

    These are ``epoch`` (from 0), ``n_tokens``, the source's ``weight``, and ``position`` (0 to 1),
    by which to sort so that the sources interleave evenly. They replace input columns of the same
    names. A source meets its quota to within half a document.

    ``tokens`` counts a row's tokens; by default these are its words. A row without tokens adds
    nothing and is left out. Null is a source like any other. Rows that share an id count once,
    and rows without one are placed by their text.
    """
    rows = _with_sampling_columns(docs, mixture, tokens)
    sizes = materialize(rows.select("pool", "draw", "n_tokens"), "sizes")
    quotas = materialize(_compute_quotas(sizes, mixture), "quotas")

    def in_blocks(members: DataFrame) -> DataFrame:
        blocks = ceil(col("source_tokens") / mixture.block_tokens)
        sourced = lookup(members, quotas, ["pool"], probe=sizes, identity=["draw"])
        return sourced.withColumn("block", pmod("draw", blocks))

    block = Window.partitionBy("pool", "block").orderBy("draw", "doc_id")
    so_far = F.sum("n_tokens").over(block.rowsBetween(Window.unboundedPreceding, 0))
    drawn = (
        in_blocks(rows)
        .join(_schedule_block_epochs(in_blocks(sizes), mixture.seed), ["pool", "block"])
        .withColumn("middle", so_far - col("n_tokens") / 2)
        .select("*", inline("visits"))
        .withColumn("position", expr("try_divide(start + middle, quota)"))
        .filter("position < 1")
    )
    added = ["epoch", "n_tokens", "weight", "position"]
    own = {
        f"own_{at}": name
        for at, name in enumerate(docs.columns)
        if name.lower() not in added
    }
    return drawn.select(*own, *added).toDF(*own.values(), *added)


def _with_sampling_columns(
    docs: DataFrame, mixture: MixtureConfig, tokens: Column | None
) -> DataFrame:
    """Rows with their size and a draw; the source is in a struct, so that a null one joins too.

    The input's columns travel one by one as ``own_0``, ``own_1``, ... So their names cannot clash,
    and those that the caller does not select are never shuffled.
    """
    own = (col("`{}`".format(name.replace("`", "``"))) for name in docs.columns)
    tokens = regexp_count("text", lit(WORD_PATTERN)) if tokens is None else tokens
    draw = xxhash64(lit(mixture.seed), "doc_id", when(isnull("doc_id"), col("text")))
    # As a generator the count is worked out once; a filter would repeat the expression.
    positive = F.filter(array(tokens.cast("bigint")), lambda count: count > 0)
    return deduplicate_by_id(docs).select(
        *(column.alias(f"own_{at}") for at, column in enumerate(own)),
        "doc_id",
        struct(col("source").cast("string").alias("source")).alias("pool"),
        draw.alias("draw"),
        explode(positive).alias("n_tokens"),
    )


def _compute_quotas(sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    sources = sizes.groupBy("pool").agg(F.sum("n_tokens").alias("source_tokens"))
    sources = materialize_summary(sources, "sources")
    # However many sources share n tokens, they have fewer than sqrt(2 n) different sizes.
    histogram = (
        sources.groupBy("source_tokens").count().toArrow().sort_by("source_tokens")
    )
    size, count = (column.to_numpy().astype(float) for column in histogram.columns)
    budget = int(size @ count) if mixture.budget is None else mixture.budget
    exponent = solve_exponent(size, count, budget, mixture) if len(size) else 1.0

    weight = F.pow("source_tokens", exponent) / (float(size**exponent @ count) or 1.0)
    quota = F.round(weight * budget).cast("bigint")
    return sources.withColumns(
        {"exponent": lit(exponent), "weight": weight, "quota": quota}
    )


def solve_exponent(
    size: np.ndarray, count: np.ndarray, budget: int, mixture: MixtureConfig
) -> float:
    """The exponent for a corpus that has ``count[i]`` sources of ``size[i]`` tokens."""
    if budget > mixture.max_epochs * (size @ count):
        raise ValueError(
            f"{budget} tokens would take more than {mixture.max_epochs} epochs"
        )

    def weights(exponent: float) -> np.ndarray:
        return size**exponent / (size**exponent @ count)

    def entropy(exponent: float) -> float:
        return -(weights(exponent) * np.log2(weights(exponent))) @ count

    def within_limit(exponent: float) -> bool:
        return (budget * weights(exponent) / size).max() <= mixture.max_epochs

    target = mixture.target_entropy
    if target is None:
        target = entropy(1) + mixture.flattening * (entropy(0) - entropy(1))
    return max(
        _bisect(lambda exponent: entropy(exponent) <= target), _bisect(within_limit)
    )


def _bisect(holds: Callable[[float], bool]) -> float:
    """The point between 0 and 1 from which a condition holds; 1 if it never does."""
    low, high = 0.0, 1.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (low, middle) if holds(middle) else (middle, high)
    return high


def _schedule_block_epochs(sizes: DataFrame, seed: int) -> DataFrame:
    """For each block that is read, the epochs in which it is and the tokens supplied before it."""
    blocks = sizes.groupBy("pool", "block", "source_tokens", "quota").agg(
        F.sum("n_tokens").alias("tokens")
    )
    visits = blocks.selectExpr(
        "*", "explode(sequence(0, int(quota div source_tokens))) AS epoch"
    )
    visits = materialize_summary(visits, "visits")
    order = ["epoch", xxhash64(lit(seed), "pool", "epoch", "block"), "block"]
    return (
        with_running_totals(visits, ["pool"], order, {"supplied": "tokens"})
        .withColumn("start", expr("supplied - tokens"))
        .filter("start < quota")
        .groupBy("pool", "block")
        .agg(collect_list(struct("epoch", "start")).alias("visits"))
    )
