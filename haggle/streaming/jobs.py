"""Helpers for running streaming queries and writing their micro-batches to tables."""

import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import reduce
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from haggle.sources.store import KeyedTable, VersionedTable
from haggle.sources.tables import create_empty_dataframe

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its ``foreachBatch`` handler, and the output tables whose union is the result.

    The optional ``poll`` callback registers new input for sources that do not discover it automatically.
    """

    stream: DataFrame
    path: str
    tables: Sequence[VersionedTable]
    write_batch: Callable[[DataFrame, int | None], None]
    poll: Callable[[], None] | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the streaming query with any Spark trigger, such as ``processingTime="1 minute"``."""
        if self.poll:
            self.poll()
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self.write_batch
        )
        writer = writer.trigger(**trigger) if trigger else writer
        query = writer.option("checkpointLocation", f"{self.path}/checkpoint").start()
        if self.poll and not (trigger.get("availableNow") or trigger.get("once")):
            interval = trigger.get("processingTime") or "1 second"
            Thread(
                target=self._keep_polling, args=(query, interval), daemon=True
            ).start()
        return query

    def catch_up(self) -> DataFrame:
        """Process all pending input, stop, and return the union of the output tables."""
        self.start(availableNow=True).awaitTermination()
        if not all(table.exists() for table in self.tables):
            # No input has arrived yet, so write an empty batch to create the tables.
            self.write_batch(
                create_empty_dataframe(self.stream.sparkSession, self.stream.schema),
                None,
            )
        return reduce(DataFrame.unionByName, [table.read() for table in self.tables])

    def _keep_polling(self, query: StreamingQuery, interval: str) -> None:
        trigger = self.stream.sparkSession._jvm.org.apache.spark.sql.streaming.Trigger.ProcessingTime(
            interval
        )
        # Query failures are raised to the caller awaiting the query, so they can be suppressed here.
        with suppress(StreamingQueryException):
            while not query.awaitTermination(max(1, trigger.intervalMs() / 1000)):
                try:
                    self.poll()
                except Exception:
                    log.exception(
                        "Looking for new input of %s failed, and will be tried again",
                        self.path,
                    )


def create_upsert_job(
    changes_df: DataFrame, path: str, table_name: str, keys: Sequence[str]
) -> StreamJob:
    """Create a job that upserts the changed keys of a streaming aggregate maintained in Spark's state store."""
    table = KeyedTable(changes_df.sparkSession, f"{path}/{table_name}", keys)

    def write_batch(batch_df: DataFrame, batch_id: int | None) -> None:
        if table.has_batch(batch_id):
            # This batch is already committed, but it must still be computed for the state store to advance.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    return StreamJob(changes_df, path, [table], write_batch)


class DailyFactTable:
    """A fact table partitioned by day, for history that a stream must look up but cannot fit in one state row."""

    def __init__(self, spark: SparkSession, path: str, day: str):
        self._table = VersionedTable(spark, f"{path}/facts", partition_by=[day])
        self._day = day

    def add(self, facts_df: DataFrame, batch_id: int | None) -> None:
        """Append a micro-batch of facts, skipping replayed batches."""
        self._table.append(facts_df.hint("rebalance", self._day), batch_id)

    def on_days_of(self, lookup_keys_df: DataFrame) -> DataFrame:
        """Read only the day partitions in ``lookup_keys_df``, with ``is_new`` flagging rows from the latest batch."""
        days = [day for (day,) in lookup_keys_df.select(self._day).distinct().collect()]
        return self._table.read_flagged().filter(F.col(self._day).isin(days))
