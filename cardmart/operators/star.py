"""Filter, slice, denormalize and aggregate the fact table of a star schema."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from cardmart.operators.joins import lookup, lookup_frequent_first
from cardmart.schema import (
    DATE,
    DIMENSIONS,
    LONG_PLAN,
    MONEY_TOTAL,
    PAID_UPFRONT,
    SHORT_PLAN,
    Dimension,
    get_attribute_dimension,
)
from cardmart.session import fits_broadcast, materialize, materialize_unless_small
from cardmart.warehouse import Warehouse

# Dimension attributes mapped to their allowed values.
Slicers = Mapping[str, Iterable]

# Output column -> (aggregate SQL template, input expression evaluated on each fact row).
_TOTAL_AGGREGATES = {
    "qtd_compras": ("sum({})", "if(valor_brl > 0, 1L, NULL)"),
    "total_gasto": (
        f"CAST(sum({{}}) AS {MONEY_TOTAL})",
        "if(valor_brl > 0, valor_brl, NULL)",
    ),
    "maior_compra": ("max({})", "if(valor_brl > 0, valor_brl, NULL)"),
    "menor_compra": ("min({})", "if(valor_brl > 0, valor_brl, NULL)"),
    "qtd_estornos": ("sum({})", "if(valor_brl < 0, 1L, NULL)"),
    "total_estornos": (
        f"CAST(sum({{}}) AS {MONEY_TOTAL})",
        "if(valor_brl < 0, valor_brl, NULL)",
    ),
}


def filter_purchases(fact_df: DataFrame) -> DataFrame:
    """Return lines with a positive amount. Each installment counts as a separate purchase."""
    return fact_df.filter("valor_brl > 0")


def filter_credits(fact_df: DataFrame) -> DataFrame:
    """Return lines with a negative amount: refunds, fee reversals and bill payments."""
    return fact_df.filter("valor_brl < 0")


def filter_foreign_lines(fact_df: DataFrame) -> DataFrame:
    """Return lines charged in US dollars, including refunds."""
    return fact_df.filter("valor_usd > 0")


def add_payment_type(fact_df: DataFrame) -> DataFrame:
    """Add ``tipo_pagamento``. Null or invalid installment counts are classified as long plans."""
    installment_count = col("total_parcelas")
    payment_type = when(installment_count == 1, PAID_UPFRONT).when(
        installment_count.between(2, 6), SHORT_PLAN
    )
    return fact_df.withColumn("tipo_pagamento", payment_type.otherwise(LONG_PLAN))


def _group_by_dimension(attributes: Iterable[str]) -> dict[Dimension, list[str]]:
    attrs_by_dim = {}
    for attribute in attributes:
        attrs_by_dim.setdefault(get_attribute_dimension(attribute), []).append(
            attribute
        )
    return attrs_by_dim


def join_dimension_attributes(
    warehouse: Warehouse,
    df: DataFrame,
    attributes: Iterable[str],
    *,
    keep_orphans: bool = False,
    stored_ids: DataFrame | None = None,
) -> DataFrame:
    """Join dimension attributes to ``df`` on its dimension ids.

    Rows with no matching dimension row are dropped, or get null attributes with ``keep_orphans``.
    ``stored_ids`` is a stored table containing all ids in ``df``. It is used to count key
    frequencies, so that only rows with rare ids are shuffled when joining a large dimension.
    """
    join_fn, probe_df = (
        (lookup, df) if stored_ids is None else (lookup_frequent_first, stored_ids)
    )
    joined_df = df
    join_type = "left" if keep_orphans else "inner"
    for dimension, attrs in _group_by_dimension(attributes).items():
        dim_df = warehouse[dimension.table].select(dimension.id, *attrs)
        joined_df = join_fn(
            joined_df, dim_df, [dimension.id], join_type, probe=probe_df
        )
    return joined_df


def join_purchase_date(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    """Add the purchase date as ``data_completa`` and drop rows where it is unknown."""
    return join_dimension_attributes(warehouse, df, DATE.key).filter(
        "data_completa IS NOT NULL"
    )


def star_join(
    warehouse: Warehouse, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Replace the given dimensions' ids in the fact table with attributes, dropping orphan rows."""
    attrs_by_id_col = {dimension.id: dimension.attributes for dimension in dimensions}
    attributes = [attr for attrs in attrs_by_id_col.values() for attr in attrs]
    output_cols = [
        name
        for column in warehouse.fact.columns
        for name in attrs_by_id_col.get(column, [column])
    ]
    return join_dimension_attributes(warehouse, warehouse.fact, attributes).select(
        *output_cols
    )


def slice_warehouse(warehouse: Warehouse, slicers: Slicers | None) -> Warehouse:
    """Return the warehouse with only the fact rows matching every slicer. Nulls never match.

    Stored facts are sorted by date id, so the selected date id range is also pushed down to the
    scan to enable data skipping.
    """
    if not slicers:
        return warehouse
    fact_df = warehouse.fact
    for dimension, attrs in _group_by_dimension(slicers).items():
        dim_df = warehouse[dimension.table].filter(
            build_slicer_predicate({attr: slicers[attr] for attr in attrs})
        )
        ids_df = materialize_unless_small(dim_df.select(dimension.id), "selected-ids")
        if dimension is DATE:
            min_id, max_id = ids_df.select(F.min(DATE.id), F.max(DATE.id)).first()
            fact_df = fact_df.filter(col(DATE.id).between(min_id, max_id))
        fact_df = lookup(
            fact_df, ids_df, [dimension.id], "left_semi", probe=warehouse.fact
        )
    return warehouse.with_fact(fact_df.select(*warehouse.fact.columns))


def build_slicer_predicate(slicers: Slicers) -> Column:
    """Build a predicate that is true when every sliced attribute has an allowed value."""
    predicate = lit(True)
    for attr, allowed in slicers.items():
        predicate &= col(attr).isin(
            [allowed] if isinstance(allowed, str) else list(allowed)
        )
    return predicate


def aggregate_totals(
    warehouse: Warehouse,
    df: DataFrame,
    group_cols: Sequence[str],
    *,
    keep_orphans: bool = False,
) -> DataFrame:
    """Compute purchase and credit counts and sums, and the min and max purchase, per group.

    ``group_cols`` names dimension attributes or columns of ``df``. An aggregate with no qualifying
    rows is null. Broadcastable dimensions are joined first, so that days roll up to months before
    any shuffle. Larger ones are joined after pre-aggregating by id, which reduces the shuffle and
    avoids skew from hot cards or merchants.
    """
    attrs_by_dim = _group_by_dimension(
        name for name in group_cols if name not in df.columns
    )
    large_dims = [
        dimension
        for dimension in attrs_by_dim
        if not fits_broadcast(warehouse[dimension.table])
    ]
    deferred_attrs = [
        attr for dimension in large_dims for attr in attrs_by_dim[dimension]
    ]
    broadcast_attrs = [
        attr
        for attrs in attrs_by_dim.values()
        for attr in attrs
        if attr not in deferred_attrs
    ]

    keys = [
        *(name for name in group_cols if name not in deferred_attrs),
        *(dimension.id for dimension in large_dims),
    ]
    totals_df = _aggregate_by_keys(
        join_dimension_attributes(
            warehouse, df, broadcast_attrs, keep_orphans=keep_orphans
        ),
        keys,
    )
    join_type = "left" if keep_orphans else "inner"
    for dimension in large_dims:
        dim_df = warehouse[dimension.table].select(
            dimension.id, *attrs_by_dim[dimension]
        )
        if len(large_dims) == 1:
            totals_df = totals_df.join(dim_df, dimension.id, join_type)
        else:
            # The join key can still be skewed: a hot merchant has one row per card.
            totals_df = lookup(totals_df, dim_df, [dimension.id], join_type, probe=df)
    return _aggregate_by_keys(totals_df, group_cols) if large_dims else totals_df


def _aggregate_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate fact rows by ``keys``, or roll up rows that are already aggregated."""
    columns = df.columns
    agg_exprs = (
        expr(f"{agg_template.format(name if name in columns else input_sql)} AS {name}")
        for name, (agg_template, input_sql) in _TOTAL_AGGREGATES.items()
    )
    return df.groupBy(*dict.fromkeys(keys)).agg(*agg_exprs)


def summarize_purchases(warehouse: Warehouse, id_cols: Sequence[str]) -> Warehouse:
    """Return the warehouse with its fact table replaced by materialized totals per ``id_cols``.

    ``aggregate_totals`` returns the same purchase totals from it for any attributes of those
    dimensions, so several reports can share a single scan of the original fact table.
    """
    totals_df = materialize(
        _aggregate_by_keys(filter_purchases(warehouse.fact), id_cols),
        "purchase-summary",
    )
    return warehouse.with_fact(totals_df.withColumn("valor_brl", col("total_gasto")))
