"""A target folder of Parquet tables with atomic multi-table commits.

Every write goes to a new folder, ``<target>/<table>/<version>-<token>``. Readers see it only after
``commit`` has added a small JSON manifest to ``<target>/_commits`` that lists each table's folders.
A job that fails midway therefore leaves the last committed tables untouched, and replacing a table
never deletes files. Each target supports only one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, max_by, struct
from pyspark.sql.types import StructType

from cardmart.session import (
    run_concurrently,
    get_hadoop_path,
    estimate_partition_count,
    write_text,
)

# Tiered compaction merges this many folders of one generation into one folder of the next. After n
# appends a table has about log(n) generations (in this base), each with at most this many folders,
# and a row has been rewritten once per generation.
FOLDERS_PER_MERGE = 8


class TableStore:
    """The tables of a target as of its latest commit, plus this instance's uncommitted changes.

    ``notes`` holds metadata, such as a stream's last batch id, that is committed with the tables.
    """

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.target = target.rstrip("/")
        self.version = self._latest_version()
        manifest = self._read_commit() if self.version else {"tables": {}, "notes": {}}
        self._tables = manifest["tables"]
        self.notes = manifest["notes"]

    def __contains__(self, table: str) -> bool:
        return table in self._tables

    @property
    def tables(self) -> list[str]:
        return sorted(self._tables)

    def folders(self, table: str) -> list[str]:
        """Return the paths of the Parquet folders that make up a table."""
        return [f"{self.target}/{folder}" for folder in self._entry(table)["folders"]]

    def read(self, table: str, folders: Sequence[str] | None = None) -> DataFrame:
        """Read a table's current rows, optionally from only the given folders."""
        entry = self._entry(table)
        reader = self.spark.read.schema(StructType.fromJson(entry["schema"]))
        df = reader.parquet(*(folders or self.folders(table)))
        key_columns = entry.get("key")
        if not key_columns:
            return df
        columns = [name for name in df.columns if name != "_version"]
        if len(folders or entry["folders"]) > 1:
            values = struct(*(name for name in columns if name not in key_columns))
            # Keys are unique within a folder, so map-side aggregation would only add a wasted sort.
            partitioned_df = df.repartition(estimate_partition_count(df), *key_columns)
            latest_df = partitioned_df.groupBy(*key_columns).agg(
                max_by(values, "_version").alias("_newest")
            )
            df = latest_df.select(*key_columns, "_newest.*")
        return df.select(*columns)

    def folders_of(
        self, table: str, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Return the table's folders that contain any row selected by ``filter_fn``."""
        folder_col = expr("element_at(split(_metadata.file_path, '/'), -2)")
        matched_df = filter_fn(self.read(table).withColumn("_folder", folder_col))
        folder_names = {
            name for (name,) in matched_df.select("_folder").distinct().collect()
        }
        return [
            path
            for path in self.folders(table)
            if path.rpartition("/")[2] in folder_names
        ]

    def replace(self, table: str, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite a table with ``df``. Sorted input stays sorted across the part files.

        With ``order``, this write and later ones are range-partitioned on those columns, so that
        filters on them can skip files using Parquet statistics.
        """
        folder = self._write(table, df, order)
        entry = {
            "schema": df.schema.jsonValue(),
            "order": list(order),
            "folders": [folder],
        }
        self._tables[table] = entry

    def replace_all(
        self,
        tables: Mapping[str, DataFrame],
        sort_orders: Mapping[str, Sequence[str]] | None = None,
    ) -> None:
        """Overwrite independent tables concurrently, each with an optional sort order."""

        def replace_table(table: str) -> None:
            self.replace(table, tables[table], (sort_orders or {}).get(table, ()))

        run_concurrently(self.spark, replace_table, tables)

    def append(
        self,
        table: str,
        df: DataFrame,
        instead_of: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> str:
        """Append rows, replacing any folders in ``instead_of``, and return the new folder's path.

        ``order`` works as in ``replace`` and applies only if the table does not exist yet.
        """
        if table not in self:
            self.replace(table, df, order)
        else:
            if not instead_of:
                self._merge_small_folders(table)
            self._add_folder(table, df, instead_of)
        return self.folders(table)[-1]

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key_columns: Sequence[str],
        order: Sequence[str] = (),
    ) -> None:
        """Insert or update one row per key. Call at most once per table per commit.

        This is merge-on-read: only the given rows are written, and reads keep each key's latest row.
        """
        self.append(
            table, df.withColumn("_version", lit(self.version + 1)), order=order
        )
        self._tables[table]["key"] = list(key_columns)

    def compact(self, table: str, last_n: int = 0) -> None:
        """Compact all of a table's folders, or only the ``last_n`` most recent, into one."""
        folders = self.folders(table)[-last_n:]
        df = self.read(table, folders)
        if self._entry(table).get("key"):
            df = df.withColumn("_version", lit(self.version))
        self._add_folder(table, df, folders, promotion=1)

    def rename(self, table: str, new_name: str) -> None:
        """Rename a table, replacing any existing table of that name. No files are moved."""
        self._tables[new_name] = self._entry(table)
        self.forget(table)

    def forget(self, table: str) -> None:
        """Drop a table from future commits without deleting its files."""
        self._tables.pop(table, None)

    def commit(self, **notes) -> None:
        """Atomically publish all changes made since the last commit."""
        self.notes.update(notes)
        draft_name = f"_commits/{uuid.uuid4().hex}.draft"
        manifest_json = json.dumps({"tables": self._tables, "notes": self.notes})
        write_text(self.spark, f"{self.target}/{draft_name}", manifest_json)
        draft_path, file_system = self._path(draft_name)
        commit_path, _ = self._path(_get_commit_path(self.version + 1))
        if file_system.exists(commit_path) or not file_system.rename(
            draft_path, commit_path
        ):
            raise RuntimeError(
                f"another job has written to {self.target}; run this one again"
            )
        self.version += 1

    def stale_folders(self) -> list[str]:
        """List folders that the latest commit no longer references, for use by a retention policy.

        Excludes writes that may still be in progress and anything this store did not create.
        """
        referenced = {
            folder for entry in self._tables.values() for folder in entry["folders"]
        }
        candidates = {
            f"{parent}/{name}"
            for parent in self._children("")
            for name in self._children(parent)
            if re.fullmatch(r"\d{8}-[0-9a-f]{12}", name)
            and int(name[:8]) <= self.version
        }
        return [f"{self.target}/{folder}" for folder in sorted(candidates - referenced)]

    def _entry(self, table: str) -> dict:
        if table not in self:
            raise FileNotFoundError(f"{self.target} has no table {table}")
        return self._tables[table]

    def _aligned(self, table: str, df: DataFrame) -> DataFrame:
        stored_schema = StructType.fromJson(self._tables[table]["schema"])
        expected_types = {
            field.name: field.dataType.simpleString() for field in stored_schema
        }
        if dict(df.dtypes) != expected_types:
            raise ValueError(
                f"{table} has the columns {expected_types}, not {dict(df.dtypes)}"
            )
        return df.select(*expected_types)

    def _merge_small_folders(self, table: str) -> None:
        entry = self._tables[table]
        while (
            len(recent_folders := entry["folders"][-FOLDERS_PER_MERGE:])
            == FOLDERS_PER_MERGE
        ):
            first_gen, *later_gens = (
                entry.get("generations", {}).get(name, 0) for name in recent_folders
            )
            if first_gen > min(later_gens):
                break
            self.compact(table, FOLDERS_PER_MERGE)

    def _add_folder(
        self, table: str, df: DataFrame, instead_of: Sequence[str], promotion: int = 0
    ) -> None:
        entry = self._tables[table]
        new_folder = self._write(
            table, self._aligned(table, df), entry.get("order", ())
        )
        replaced = [
            name for name in entry["folders"] if f"{self.target}/{name}" in instead_of
        ]
        generations = entry.setdefault("generations", {})
        generations[new_folder] = (
            max([0, *(generations.pop(name, 0) for name in replaced)]) + promotion
        )
        entry["folders"] = [
            *(name for name in entry["folders"] if name not in replaced),
            new_folder,
        ]

    def _write(self, table: str, df: DataFrame, order: Sequence[str]) -> str:
        # Strip any suffix such as ".pending", because the table may later be renamed without it.
        folder = (
            f"{table.partition('.')[0]}/{self.version + 1:08d}-{uuid.uuid4().hex[:12]}"
        )
        if order:
            df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        df.write.parquet(f"{self.target}/{folder}")
        return folder

    def _latest_version(self) -> int:
        """Find the latest version by exponential search. Versions are contiguous, so no listing is needed."""

        def is_uncommitted(version: int) -> bool:
            hadoop_path, file_system = self._path(_get_commit_path(version))
            return not file_system.exists(hadoop_path)

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, upper_bound // 2 + 1, key=is_uncommitted
            )
            - 1
        )

    def _path(self, relative_path: str):
        return get_hadoop_path(self.spark, f"{self.target}/{relative_path}")

    def _children(self, relative_path: str) -> list[str]:
        hadoop_path, file_system = self._path(relative_path)
        if not file_system.exists(hadoop_path):
            return []
        return [
            status.getPath().getName() for status in file_system.listStatus(hadoop_path)
        ]

    def _read_commit(self) -> dict:
        hadoop_path, file_system = self._path(_get_commit_path(self.version))
        stream = file_system.open(hadoop_path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
