"""Warehouse maintenance: apply corrected statements, repair orphaned keys and archive old rows.

Each operation is idempotent, makes one commit per target and preserves all unaffected ids. Only
folders that contain a changed row are rewritten.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, coalesce, col, expr, lit, posexplode

from cardmart.functions.bitmasks import block_of, is_member, mask_of
from cardmart.functions.paths import extract_due_date
from cardmart.loading import extend_dimension, append_to_warehouse, get_max_id
from cardmart.operators.joins import lookup
from cardmart.operators.reissues import get_latest_versions, get_lines_for_versions
from cardmart.schema import (
    DIMENSION_IDS,
    DIMENSIONS,
    FACT,
    NO_CATEGORY,
    NO_HOLDER,
    NO_MERCHANT,
    ORIGINS,
    Dimension,
    get_id_column,
)
from cardmart.session import (
    run_concurrently,
    fits_broadcast,
    materialize,
    materialize_summary,
    qualify_path,
    scratch_scope,
)
from cardmart.sources.store import TableStore
from cardmart.sources.tables import FACT_ORDER

REPAIRED_FACTS = "fatos_reparados"

_PLACEHOLDER_KEYS = (
    "date(NULL) AS data_completa",
    f"'{NO_HOLDER}' AS nome_titular",
    "'' AS final_cartao",
    f"'{NO_CATEGORY}' AS nome_categoria",
    f"'{NO_MERCHANT}' AS nome_estabelecimento",
)
_FILE_KEY = ["arquivo_origem"]


def _build_id_bitmap(ids: DataFrame, id_column: str) -> DataFrame:
    """Encode ids as a bitmap, which can still be broadcast when the raw ids are far too large."""
    bitmap_df = ids.groupBy(block_of(id_column).alias("_block")).agg(
        mask_of(id_column).alias("_mask")
    )
    if fits_broadcast(ids.select(id_column)):
        return broadcast(bitmap_df)
    return materialize_summary(bitmap_df, "id-set")


def _is_in_bitmap(id_column: str) -> Column:
    return (block_of(id_column) == col("_block")) & is_member("_mask", id_column)


def _semi_join_ids(df: DataFrame, id_bitmap: DataFrame, id_column: str) -> DataFrame:
    return df.join(id_bitmap, _is_in_bitmap(id_column), "left_semi")


def _anti_join_ids(df: DataFrame, id_bitmap: DataFrame, id_column: str) -> DataFrame:
    return df.join(id_bitmap, _is_in_bitmap(id_column), "left_anti")


def _remove(store: TableStore, table: str, id_bitmap: DataFrame) -> None:
    """Delete rows by id, first recording the table's highest id so that ids are never reused."""
    get_max_id(store, table)
    id_column = get_id_column(table)
    if folders := store.folders_of(
        table, lambda df: _semi_join_ids(df, id_bitmap, id_column)
    ):
        remaining_df = _anti_join_ids(store.read(table, folders), id_bitmap, id_column)
        store.append(table, remaining_df, instead_of=folders)


@scratch_scope()
def apply_reissues(store: TableStore, reissues: DataFrame) -> None:
    """Replace each file's fact rows with its latest reissue, if newer than the stored version.

    The new lines get new transaction ids, and files that were never loaded are inserted.
    """
    origins_df = store.read(ORIGINS)
    incoming_df = get_latest_versions(reissues)
    affected_df = materialize(
        lookup(origins_df, incoming_df.select(*_FILE_KEY), _FILE_KEY, "left_semi"),
        "origins",
    )
    stored_versions_df = affected_df.groupBy(*_FILE_KEY).agg(
        F.max("versao").alias("_stored")
    )
    newer_df = incoming_df.join(stored_versions_df, _FILE_KEY, "left").filter(
        "_stored IS NULL OR versao > _stored"
    )
    new_versions_df = materialize(newer_df, "winners")
    if new_versions_df.isEmpty():
        return

    superseded = lookup(
        affected_df, new_versions_df.select(*_FILE_KEY), _FILE_KEY, "left_semi"
    )
    superseded = _build_id_bitmap(
        materialize(superseded.select("id_transacao"), "replaced"), "id_transacao"
    )
    run_concurrently(
        store.spark, lambda table: _remove(store, table, superseded), (FACT, ORIGINS)
    )
    lines_df = materialize(
        get_lines_for_versions(reissues, new_versions_df), "reissued"
    )
    append_to_warehouse(
        store, lines_df, after=max(get_max_id(store, FACT), get_max_id(store, ORIGINS))
    )
    store.commit()


@scratch_scope()
def repair_orphans(store: TableStore) -> DataFrame:
    """Remap orphaned foreign keys to their dimension's placeholder row, inserting it if needed.

    Returns the repaired rows with their original ids and ``qtd_reparos``, the number of ids changed.
    These rows are also appended to the ``fatos_reparados`` table as an audit trail.
    """
    spark, fact_df = store.spark, store.read(FACT)
    placeholder_df = spark.range(1).selectExpr(*_PLACEHOLDER_KEYS)

    def build_id_mapping(dimension: Dimension) -> DataFrame:
        fact_ids_df = fact_df.select(dimension.id).distinct()
        dimension_ids_df = store.read(dimension.table).select(dimension.id)
        orphan_ids_df = materialize(
            fact_ids_df.join(dimension_ids_df, dimension.id, "left_anti"), "orphans"
        )
        placeholder_row = (
            None
            if orphan_ids_df.isEmpty()
            else extend_dimension(store, placeholder_df, dimension).first()
        )
        new_id = lit(placeholder_row and placeholder_row[dimension.id]).cast("bigint")
        return orphan_ids_df.withColumn(f"_new_{dimension.id}", new_id)

    joined_df = fact_df
    for id_column, mapping_df in zip(
        DIMENSION_IDS, run_concurrently(spark, build_id_mapping, DIMENSIONS)
    ):
        joined_df = lookup(joined_df, mapping_df, [id_column], "left", probe=fact_df)
    repair_count_sql = " + ".join(
        f"int(_new_{id_column} IS NOT NULL)" for id_column in DIMENSION_IDS
    )
    orphans_df = joined_df.withColumn("qtd_reparos", expr(repair_count_sql)).filter(
        "qtd_reparos > 0"
    )
    orphans_df = materialize(orphans_df, "orphan-facts")
    audit_df = orphans_df.select("id_transacao", *DIMENSION_IDS, "qtd_reparos")
    if orphans_df.isEmpty():
        return spark.createDataFrame([], audit_df.schema).limit(0)

    _remove(store, FACT, _build_id_bitmap(orphans_df, "id_transacao"))
    new_ids = {
        id_column: coalesce(f"_new_{id_column}", id_column)
        for id_column in DIMENSION_IDS
    }
    store.append(FACT, orphans_df.withColumns(new_ids).select(*fact_df.columns))
    audit_folder = store.append(REPAIRED_FACTS, audit_df)
    store.commit()
    return store.read(REPAIRED_FACTS, [audit_folder])


@scratch_scope()
def archive_statements(live: TableStore, archive: TableStore, cutoff: date) -> None:
    """Move statements due before ``cutoff`` to a self-contained archive warehouse.

    A dimension row is copied to the archive if an expired fact references it, and is then deleted
    from the live warehouse if no other fact does. The archive is committed first, so a failure
    between the commits loses no data and a rerun completes the move. Archived files remain marked
    as loaded, so later appends do not reload them.
    """
    if qualify_path(live.spark, live.target) == qualify_path(
        live.spark, archive.target
    ):
        raise ValueError("the archive needs a target of its own")
    fact_df = live.read(FACT)
    origins_df = live.read(ORIGINS)
    expired_origins_df = materialize(
        origins_df.filter(extract_due_date() < cutoff), "overdue"
    )
    expired_df = _semi_join_ids(
        fact_df, _build_id_bitmap(expired_origins_df, "id_transacao"), "id_transacao"
    )
    expired_df = materialize(expired_df, "expired")
    expired_bitmap = _build_id_bitmap(expired_df, "id_transacao")
    foreign_keys = posexplode(array(*DIMENSION_IDS)).alias("_dimension", "id")
    ref_counts_df = materialize(
        fact_df.select(foreign_keys, lit(False).alias("_expired"))
        .union(expired_df.select(foreign_keys, lit(True)))
        .groupBy("_dimension", "id")
        .agg(
            expr("count_if(_expired) AS _moved"), expr("count_if(NOT _expired) AS _all")
        )
        .filter("_moved > 0"),
        "uses",
    )

    to_archive = {
        FACT: expired_df,
        ORIGINS: _semi_join_ids(expired_origins_df, expired_bitmap, "id_transacao"),
    }
    to_delete = {FACT: expired_bitmap, ORIGINS: expired_bitmap}
    for index, dimension in enumerate(DIMENSIONS):
        ids, table = ref_counts_df.filter(col("_dimension") == index), dimension.table
        to_archive[table] = _semi_join_ids(
            live.read(table), _build_id_bitmap(ids, "id"), dimension.id
        )
        to_delete[table] = _build_id_bitmap(ids.filter("_moved = _all"), "id")

    def copy_to_archive(table: str) -> None:
        df = to_archive[table]
        id_column = get_id_column(table)
        if table in archive:
            df = _anti_join_ids(
                df, _build_id_bitmap(archive.read(table), id_column), id_column
            )
        archive.append(table, df, order=FACT_ORDER if table == FACT else ())

    if FACT not in archive or not expired_df.isEmpty():
        run_concurrently(live.spark, copy_to_archive, to_archive)
        archive.commit()
        run_concurrently(
            live.spark, lambda table: _remove(live, table, to_delete[table]), to_delete
        )
        live.commit()
