"""Build the dimension and fact tables from cleaned statement lines."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, isnull, when

from cardmart.functions.bitmasks import block_of, mask_of, members_above
from cardmart.operators.cleaning import (
    add_calendar_parts,
    clean_statements,
    with_pushdown_barrier,
)
from cardmart.operators.joins import join_on, lookup, broadcast_most_used
from cardmart.operators.ordering import assign_surrogate_keys, with_running_totals
from cardmart.operators.parcels import join_in_parcels
from cardmart.schema import (
    DATE,
    DIMENSIONS,
    FACT,
    FACT_COLUMNS,
    LINE_KEY,
    ORIGINS,
    Dimension,
)
from cardmart.session import (
    run_concurrently,
    fits_broadcast,
    fits_broadcast_in_memory,
    materialize,
    materialize_unless_small,
)
from cardmart.warehouse import Warehouse

_BLOCK_KEY = ["arquivo_origem", "_block"]


def build_dimension(
    clean: DataFrame, dimension: Dimension, *, counted: bool = False
) -> DataFrame:
    """Return one row per distinct natural key, with surrogate ids 1..N in key order, nulls last.

    If ``counted``, include each key's line count as ``_lines``.
    """
    dim_df = first_members(clean, dimension)
    return dim_df if counted else dim_df.drop("_lines")


def first_members(clean: DataFrame, dimension: Dimension) -> DataFrame:
    """Build the dimension rows for an initial load, with each key's line count as ``_lines``."""
    return _assign_dimension_ids(
        _count_lines_by_key(clean, dimension), dimension, after=0
    )


def match_dimension_keys(
    clean: DataFrame, dimension: Dimension, existing_df: DataFrame, after: int
) -> tuple[DataFrame, DataFrame]:
    """Split the natural keys of cleaned lines into existing and new dimension keys.

    The first result has each existing key with its id, or its lowest id if the key is duplicated.
    The second has a full dimension row for each new key, with ids starting at ``after + 1``. Both
    include the ``_lines`` count. A small batch's keys are broadcast to avoid shuffling the existing
    dimension.
    """
    columns = [dimension.id, *dimension.key]
    key_counts_df = materialize(_count_lines_by_key(clean, dimension), "keys")
    batch_keys_df = key_counts_df.select(*dimension.key)
    existing_keys_df = existing_df[columns]
    # Without a broadcast, pre-filtering with a semi join would shuffle both sides twice.
    if fits_broadcast(batch_keys_df):
        existing_keys_df = lookup(
            existing_keys_df,
            batch_keys_df,
            dimension.key,
            "semi",
            null_safe=dimension is DATE,
        )
    merged_df = (
        key_counts_df.unionByName(existing_keys_df, allowMissingColumns=True)
        .groupBy(*dimension.key)
        .agg(F.min(dimension.id).alias(dimension.id), F.max("_lines").alias("_lines"))
        .filter("_lines IS NOT NULL")
    )
    keys_df = materialize(merged_df.select(*columns, "_lines"), "matched-keys")
    new_keys_df = keys_df.filter(isnull(dimension.id)).drop(dimension.id)
    return keys_df.filter(isnotnull(dimension.id)), _assign_dimension_ids(
        new_keys_df, dimension, after
    )


def _count_lines_by_key(clean: DataFrame, dimension: Dimension) -> DataFrame:
    return clean.groupBy(*dimension.key).agg(count("*").alias("_lines"))


def _assign_dimension_ids(
    keys_df: DataFrame, dimension: Dimension, after: int
) -> DataFrame:
    dim_df = assign_surrogate_keys(keys_df, dimension.key, dimension.id, after)
    return add_calendar_parts(dim_df) if dimension is DATE else dim_df


def assign_transaction_ids(lines: DataFrame, after: int = 0) -> DataFrame:
    """Add a sequential ``id_transacao`` starting at ``after + 1``, ordered by file and position.

    To avoid sorting the lines, each block of 64 positions in a file is encoded as a bitmask of the
    positions present, and only the blocks are sorted. A line's id is the cumulative line count at
    the end of its block minus the number of set bits above its own. Positions may have gaps and
    files may be of any size, but each (file, position) pair must be unique.
    """
    return _join_transaction_ids(lines, _build_line_blocks(lines), after)


def _build_line_blocks(lines: DataFrame) -> DataFrame:
    grouped = lines.groupBy("arquivo_origem", block_of("linha_origem").alias("_block"))
    masks_df = grouped.agg(mask_of("linha_origem").alias("_mask"))
    blocks_df = with_running_totals(
        masks_df, [], _BLOCK_KEY, {"_end": "bit_count(_mask)"}
    )
    return materialize_unless_small(blocks_df, "line-blocks")


def _join_transaction_ids(
    lines: DataFrame, blocks_df: DataFrame, after: int
) -> DataFrame:
    transaction_id = col("_end") - members_above("_mask", "linha_origem") + after
    with_block_df = lines.withColumn("_block", block_of("linha_origem"))
    # Sorted paths and counts compress so well that on-disk size underestimates the broadcast size.
    if fits_broadcast_in_memory(blocks_df):
        joined_df = with_block_df.join(blocks_df, _BLOCK_KEY)
    else:
        (line_count,) = blocks_df.select(F.max("_end")).first()
        joined_df = join_in_parcels(
            with_block_df, blocks_df, _BLOCK_KEY, line_count or 0
        )
    return joined_df.select(transaction_id.alias("id_transacao"), *lines.columns)


def assemble_star(
    clean: DataFrame,
    dimension_builder: Callable[[Dimension], DataFrame],
    after: int = 0,
) -> Warehouse:
    """Assemble the dimension, fact and origins tables for the cleaned lines.

    ``dimension_builder`` must return one row per natural key in the lines, with its ``_lines``
    count. The four dimension builds and the line numbering are independent and run concurrently.
    """
    tasks = [
        partial(_build_line_blocks, clean),
        *(partial(dimension_builder, dim) for dim in DIMENSIONS),
    ]
    blocks_df, *dim_dfs = run_concurrently(
        clean.sparkSession, lambda task: task(), tasks
    )
    dim_tables = dict(zip(DIMENSIONS, dim_dfs))

    # Do the broadcast joins first, so that the natural keys they resolve are never shuffled.
    fact_df, large_dims = clean, {}
    for dim, dim_df in dim_tables.items():
        ids_df = dim_df.select(dim.id, *dim.key)
        if fits_broadcast(ids_df):
            fact_df = lookup(fact_df, ids_df, dim.key, "left", null_safe=dim is DATE)
            continue
        frequent_df, has_all_keys = broadcast_most_used(
            dim_df.select(*ids_df.columns, "_lines"), "_lines"
        )
        fact_df = _resolve_frequent_keys(fact_df, frequent_df, dim)
        if not has_all_keys:
            large_dims[dim] = ids_df
    required_cols = {
        *LINE_KEY,
        *FACT_COLUMNS,
        *(name for dim in large_dims for name in dim.key),
    }
    fact_df = _join_transaction_ids(
        fact_df.drop(*set(fact_df.columns) - required_cols), blocks_df, after
    )
    if large_dims:
        fact_df = _resolve_rare_keys(fact_df, large_dims)

    version_sql = "versao" if "versao" in clean.columns else "1 AS versao"
    return Warehouse.of(
        {
            **{dim.table: df.drop("_lines") for dim, df in dim_tables.items()},
            FACT: fact_df.select(*FACT_COLUMNS),
            ORIGINS: _join_transaction_ids(
                clean.selectExpr(*LINE_KEY, version_sql), blocks_df, after
            ),
        }
    )


def _resolve_frequent_keys(
    df: DataFrame, ids_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Replace the most frequent natural keys with their ids. The rest are too rare to cause skew."""
    joined_df = join_on(df, ids_df, dimension.key, "left", null_safe=dimension is DATE)
    is_unresolved = isnull(dimension.id)
    return joined_df.withColumns(
        {name: when(is_unresolved, col(name)) for name in dimension.key}
    )


def _resolve_rare_keys(
    df: DataFrame, large_dims: Mapping[Dimension, DataFrame]
) -> DataFrame:
    """Look up ids for rows that still have unresolved natural keys, shuffling only those rows."""
    conditions = (
        f"{dim.id} IS NULL OR coalesce({', '.join(dim.key)}) IS NOT NULL"
        for dim in large_dims
    )
    # Both branches need the same columns and no filter pushdown to reuse any upstream shuffle.
    flagged_df = with_pushdown_barrier(
        df.withColumn("_rare", expr(" OR ".join(conditions))), "_rare"
    )
    rare_df = flagged_df.filter("_rare")
    for dimension, ids_df in large_dims.items():
        rare_df = _resolve_remaining_keys(rare_df, ids_df, dimension)
    return flagged_df.filter("NOT _rare").unionByName(rare_df)


def _resolve_remaining_keys(
    df: DataFrame, ids_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Fill missing ids with a shuffle join on the key, salting resolved rows to avoid skew."""
    salted_df = df.withColumn("_salt", expr(f"nvl2({dimension.id}, id_transacao, 0L)"))
    # A literal zero would be folded into a filter, and the salt would no longer be a join key.
    lookup_df = ids_df.withColumnRenamed(dimension.id, "_id").withColumn(
        "_salt", expr("_id & 0")
    )
    joined_df = join_on(
        salted_df,
        lookup_df,
        [*dimension.key, "_salt"],
        "left",
        null_safe=dimension is DATE,
    )
    return joined_df.withColumn(dimension.id, coalesce(dimension.id, "_id")).drop(
        "_id", "_salt"
    )


def build_warehouse(lines: DataFrame) -> Warehouse:
    """Build the star schema from raw statement lines: one fact row per line, with surrogate keys."""
    clean = clean_statements(lines)
    return assemble_star(clean, partial(first_members, clean))
