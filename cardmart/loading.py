"""Load statement lines into a target, either as a resumable full reload or incrementally.

Loads are atomic: readers see all of a load's changes or none, and a failed load is safe to retry.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from cardmart.operators.cleaning import clean_statements
from cardmart.operators.extraction import file_verdicts, rejected_files
from cardmart.operators.joins import lookup
from cardmart.operators.reissues import (
    with_initial_version,
    get_latest_versions,
    get_lines_for_versions,
)
from cardmart.operators.star_schema import (
    assemble_star,
    build_dimension,
    first_members,
    match_dimension_keys,
)
from cardmart.operators.trends import merge_into_summary
from cardmart.schema import (
    DIMENSIONS,
    FACT,
    LOADED_FILES,
    ORIGINS,
    REJECTED_FILES,
    Dimension,
    get_id_column,
)
from cardmart.session import run_concurrently, materialize, scratch_scope
from cardmart.sources.store import TableStore
from cardmart.sources.tables import FACT_ORDER, HIGHEST_IDS

STAGED_LINES = "linhas"
CATEGORY_MONTH_SUMMARY = "resumo_categoria_mes"

# Each table tracks its loaded files in its own ledger, so the tables can share a target.
_LEDGER_TABLES = {
    FACT: LOADED_FILES,
    STAGED_LINES: "arquivos_preparados",
    CATEGORY_MONTH_SUMMARY: "arquivos_resumidos",
}
_FILE_KEY = ["arquivo_origem"]


def _pending_name(dimension: Dimension) -> str:
    return f"{dimension.table}.pending"


def _counts_table_name(dimension: Dimension) -> str:
    return f"{dimension.table}_contagem"


@scratch_scope()
def prepare_reload(store: TableStore, lines: DataFrame, input_id: str) -> None:
    """Run the first phase of a full reload: write the new dimensions to pending tables.

    Readers do not see pending tables. ``input_id`` identifies the content of ``lines``. Dimensions
    completed by an earlier attempt on the same input are reused; otherwise they are rebuilt. Line
    counts per key are also stored, so the second phase does not have to aggregate the lines again.
    """
    has_counts = all(_counts_table_name(dimension) in store for dimension in DIMENSIONS)
    if has_counts and store.notes.get("pending_input") == input_id:
        return
    clean = clean_statements(lines)

    def write_dimension(dimension: Dimension) -> None:
        members = build_dimension(clean, dimension, counted=True)
        store.replace(_pending_name(dimension), members.drop("_lines"))
        store.replace(
            _counts_table_name(dimension),
            members.select(dimension.id, *dimension.key, "_lines"),
        )

    run_concurrently(store.spark, write_dimension, DIMENSIONS)
    store.commit(pending_input=input_id)


@scratch_scope()
def reload(store: TableStore, lines: DataFrame, input_id: str) -> None:
    """Rebuild the warehouse from ``lines``, resuming an interrupted load of the same input."""
    prepare_reload(store, lines, input_id)
    star = assemble_star(
        clean_statements(lines),
        lambda dimension: store.read(_counts_table_name(dimension)),
    )
    tables = {
        FACT: star.fact,
        ORIGINS: star[ORIGINS],
        LOADED_FILES: _count_lines_per_file(lines),
    }
    store.replace_all(tables, {FACT: FACT_ORDER})
    for dimension in DIMENSIONS:
        store.rename(_pending_name(dimension), dimension.table)
        store.forget(_counts_table_name(dimension))
    store.commit(pending_input=None, **{HIGHEST_IDS: {}})


def _count_lines_per_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*_FILE_KEY).agg(count("*").alias("qtd_linhas"))


def _exclude_files(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lookup(lines, files.select(*_FILE_KEY), _FILE_KEY, "left_anti")


def _filter_new_files(store: TableStore, lines: DataFrame, table: str) -> DataFrame:
    """Return the lines from files not yet loaded into ``table``."""
    if _LEDGER_TABLES[table] not in store:
        return lines
    return materialize(
        _exclude_files(lines, store.read(_LEDGER_TABLES[table])), "new-lines"
    )


def _register_new_files(store: TableStore, lines: DataFrame, table: str) -> DataFrame:
    """Record new files in the ledger for ``table`` and return their lines."""
    lines = _filter_new_files(store, lines, table)
    store.append(_LEDGER_TABLES[table], _count_lines_per_file(lines))
    return lines


def get_max_id(store: TableStore, table: str) -> int:
    """Return the highest id ever assigned in a table, or 0. It is cached in ``store.notes``."""
    max_ids = store.notes.setdefault(HIGHEST_IDS, {})
    if table not in max_ids:
        max_row = (
            store.read(table).select(F.max(get_id_column(table))).first()
            if table in store
            else [0]
        )
        max_ids[table] = max_row[0] or 0
    return max_ids[table]


def _append_and_update_max_id(store: TableStore, table: str, rows: DataFrame) -> None:
    """Append rows whose ids exceed all earlier ids, and update the cached maximum."""
    folder = store.append(table, rows, order=FACT_ORDER if table == FACT else ())
    (max_id,) = store.read(table, [folder]).select(F.max(get_id_column(table))).first()
    if max_id is not None:
        store.notes.setdefault(HIGHEST_IDS, {})[table] = max_id


def merge_dimension_members(
    store: TableStore, clean: DataFrame, dimension: Dimension
) -> tuple[DataFrame, DataFrame]:
    """Insert missing keys into a stored dimension and return the existing keys and new rows."""
    table = dimension.table
    existing_keys, new_members = match_dimension_keys(
        clean, dimension, store.read(table), get_max_id(store, table)
    )
    if not new_members.isEmpty():
        _append_and_update_max_id(store, table, new_members.drop("_lines"))
    return existing_keys, new_members


def extend_dimension(
    store: TableStore, clean: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return each key in ``clean`` with its id, creating or extending the dimension as needed."""
    if dimension.table not in store:
        members = first_members(clean, dimension)
        _append_and_update_max_id(store, dimension.table, members.drop("_lines"))
        return members
    existing_keys, new_members = merge_dimension_members(store, clean, dimension)
    return existing_keys.unionByName(new_members.select(*existing_keys.columns))


def append_to_warehouse(
    store: TableStore, lines: DataFrame, after: int | None = None
) -> None:
    """Append lines to a possibly empty warehouse without committing. Existing ids are preserved.

    New dimension rows are written before the fact rows that reference them. Transaction ids
    continue from the maximum id, or from ``after`` if given. Origins and source files are recorded.
    """
    clean = clean_statements(lines)
    after = get_max_id(store, FACT) if after is None else after
    star = assemble_star(clean, partial(extend_dimension, store, clean), after)
    writes = (
        partial(_append_and_update_max_id, store, FACT, star.fact),
        partial(store.append, ORIGINS, star[ORIGINS]),
        partial(store.append, LOADED_FILES, _count_lines_per_file(lines)),
    )
    run_concurrently(store.spark, lambda write: write(), writes)


def update_quarantine(store: TableStore, parsed: DataFrame) -> None:
    """Update the quarantine status of the newly parsed files only, without committing."""
    rejected = rejected_files(parsed)
    if REJECTED_FILES in store:
        still_rejected = _exclude_files(
            store.read(REJECTED_FILES), file_verdicts(parsed)
        )
        rejected = rejected.unionByName(
            still_rejected, allowMissingColumns=True
        ).fillna({"parte": 0})
    store.replace(REJECTED_FILES, rejected)


@scratch_scope()
def append_statements(store: TableStore, lines: DataFrame) -> None:
    """Append complete statements to the warehouse, skipping files that are already loaded."""
    append_to_warehouse(store, _filter_new_files(store, lines, FACT))
    store.commit()


@scratch_scope()
def refresh_summary(store: TableStore, lines: DataFrame) -> None:
    """Merge complete statements into the month-by-category summary, at most once per file."""
    clean = clean_statements(_register_new_files(store, lines, CATEGORY_MONTH_SUMMARY))
    summary = store.read(CATEGORY_MONTH_SUMMARY)
    store.replace(CATEGORY_MONTH_SUMMARY, merge_into_summary(summary, clean))
    store.commit()


@scratch_scope()
def stage_statements(store: TableStore, lines: DataFrame) -> None:
    """Stage complete statements as version 1, skipping files already staged in any version."""
    store.append(
        STAGED_LINES,
        with_initial_version(_register_new_files(store, lines, STAGED_LINES)),
    )
    store.commit()


@scratch_scope()
def merge_reissues(store: TableStore, reissues: DataFrame) -> None:
    """Upsert the latest reissued version of each file, if it is newer than the staged version.

    Only the staging table folders that contain a replaced file are rewritten.
    """
    newer_versions = materialize(
        _filter_newer_versions(store, get_latest_versions(reissues)), "winners"
    )
    affected_folders = {
        name for (name,) in newer_versions.select("_folder").distinct().collect()
    }
    if not affected_folders:
        return
    if None in affected_folders:
        unstaged_lines = get_lines_for_versions(
            reissues, newer_versions.filter("_folder IS NULL")
        )
        store.append(
            _LEDGER_TABLES[STAGED_LINES], _count_lines_per_file(unstaged_lines)
        )

    merged = get_lines_for_versions(reissues, newer_versions)
    folders = [
        path
        for path in store.folders(STAGED_LINES)
        if path.rpartition("/")[2] in affected_folders
    ]
    if folders:
        merged = merged.unionByName(
            _exclude_files(store.read(STAGED_LINES, folders), newer_versions)
        )
    store.append(STAGED_LINES, merged, instead_of=folders)
    store.commit()


def _filter_newer_versions(
    store: TableStore, incoming_versions: DataFrame
) -> DataFrame:
    """Return the unstaged or newer incoming versions, with each file's current folder, if any."""
    folder_expr = "element_at(split(_metadata.file_path, '/'), -2) AS _folder"
    staged = (
        store.read(STAGED_LINES)
        .selectExpr(*_FILE_KEY, "versao AS _staged", folder_expr)
        .distinct()
    )
    return incoming_versions.join(staged, _FILE_KEY, "left").filter(
        "_staged IS NULL OR versao > _staged"
    )
