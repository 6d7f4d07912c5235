"""Shared streaming infrastructure: the file source, checkpointing and exactly-once commits."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmart.schema import get_schema_ddl
from cardmart.session import default_settings, scratch_scope
from cardmart.sources.landing import file_stream_reader
from cardmart.sources.store import TableStore

# Late data is never dropped, so state never expires. RocksDB keeps it on disk rather than on the
# heap, and each batch uploads only its changelog. Values set on the cluster take precedence.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_inbox_stream(
    spark: SparkSession,
    inbox: str,
    table: str = "statement_lines",
    files_per_batch: int = 10_000,
) -> DataFrame:
    """Stream the Parquet files that arrive under ``inbox``, using a staging table's schema."""
    reader = file_stream_reader(spark, files_per_batch).schema(get_schema_ddl(table))
    return reader.parquet(inbox, recursiveFileLookup=True)


def _interval_to_seconds(spark: SparkSession, interval: str) -> int:
    seconds_sql = "SELECT unix_seconds(timestamp_seconds(0) + CAST(? AS INTERVAL))"
    return max(1, spark.sql(seconds_sql, [interval]).first()[0])


@dataclass(frozen=True)
class Stream:
    """A streaming DataFrame, ``rows``, and a ``write`` function that applies a batch to ``table``.

    After a failure Spark replays the last batch. In append mode the replay is skipped, because the
    batch id was committed atomically with the tables. In update mode it must run again to save its
    state, but its rows are cumulative totals rather than deltas, so the write is idempotent.
    ``poll`` is called once per trigger interval for sources that must be notified of new input.
    """

    table: str
    rows: DataFrame
    mode: Literal["append", "update"]
    write: Callable[[TableStore, DataFrame], object]
    poll: Callable[[], object] = lambda: None

    def start(self, target: str, trigger_interval: str | None = None) -> StreamingQuery:
        """Start or resume the query. Without ``trigger_interval``, stop after the available input."""
        spark = self.rows.sparkSession

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            store = TableStore(spark, target)
            last_batch_id = store.notes.get("last_batch", -1)
            if batch_id < last_batch_id:
                raise RuntimeError(
                    f"the checkpoint of {target} is older than its tables"
                )
            if batch_id > last_batch_id or self.mode == "update":
                with scratch_scope():
                    self.write(store, batch_df)
                store.commit(last_batch=batch_id)

        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.outputMode(self.mode).foreachBatch(commit_batch)
        with default_settings(spark, _STATE_STORE_DEFAULTS):
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{target}/_checkpoint"
            )

    def run(self, target: str, trigger_interval: str | None = None) -> DataFrame:
        """Run until the query terminates and return its table, which is empty if no data arrived."""
        spark = self.rows.sparkSession
        self.poll()
        query = self.start(target, trigger_interval)
        try:
            while trigger_interval and not query.awaitTermination(
                _interval_to_seconds(spark, trigger_interval)
            ):
                self.poll()
            query.awaitTermination()
        finally:
            query.stop()
        store = TableStore(spark, target)
        if self.table not in store:
            self.write(store, spark.createDataFrame([], self.rows.schema).limit(0))
            store.commit()
        return store.read(self.table)
