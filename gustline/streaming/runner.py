"""Helpers for starting streaming queries and awaiting their termination."""

from collections.abc import Callable
from contextlib import ExitStack

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gustline.errors import GustlineError
from gustline.session import scoped_conf
from gustline.settings import Settings
from gustline.sources.scratch import Workspace
from gustline.sources.store import Output, Table
from gustline.sources.tables import create_local_dataframe, read_stream

POLL_SECONDS = 1

STATE_PARTITIONS = "spark.sql.shuffle.partitions"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

# State with low-cardinality keys, such as splits or days, does not benefit from many partitions.
SMALL_STATE_OPTIONS = {STATE_PARTITIONS: 2}


def get_large_state_options(spark: SparkSession) -> dict:
    """Return Spark options for large state: on-disk RocksDB with changelog checkpointing.

    A cluster has one state store per shuffle partition. Local mode needs only one per core.
    """
    conf = {
        "spark.sql.streaming.stateStore.providerClass": ROCKSDB,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if spark.sparkContext.master.startswith("local"):
        conf[STATE_PARTITIONS] = spark.sparkContext.defaultParallelism
    return conf


class Streams:
    """Manage one job's streaming queries, including their input, output directory and trigger."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        out_dir: str | None,
        settings: Settings,
    ):
        self.spark = spark
        self.out = Output(spark, out_dir)
        self._data_dir = data_dir
        self._settings = settings
        self._refusal: GustlineError | None = None

    def follow(self, *tables: str) -> DataFrame:
        return read_stream(self.spark, self._data_dir, tables, self._settings)

    def path(self, name: str) -> str:
        return f"{self.out.path}/{name}"

    def file_sink(
        self, df: DataFrame, name: str, file_format: str = "parquet"
    ) -> DataStreamWriter:
        """Return a writer for Spark's file sink, whose commit log ensures exactly-once output."""
        return df.writeStream.format(file_format).option("path", self.path(name))

    def batch_sink(
        self, df: DataFrame, process_batch: Callable[[DataFrame, int, Workspace], None]
    ) -> DataStreamWriter:
        """Return a writer that calls `process_batch` with each micro-batch, its ID and a workspace.

        `process_batch` must be idempotent, as batches can be replayed. It can materialize the batch
        in the workspace, which is deleted after each batch.
        """

        def process_in_workspace(batch_df: DataFrame, batch_id: int) -> None:
            try:
                with Workspace(self.spark, "batch") as workspace:
                    process_batch(batch_df, batch_id, workspace)
            except GustlineError as error:
                self._refusal = error
                raise

        return df.writeStream.foreachBatch(process_in_workspace)

    def run(
        self, writers: dict[str, DataStreamWriter], conf: dict | None = None
    ) -> None:
        """Run the named streaming queries until all terminate. If one fails, stop the others.

        A query copies the session config when it starts, so `conf` is only set during startup.
        """
        interval = self._settings.streaming.interval
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        active_queries = []
        try:
            with ExitStack() as stack:
                for key, value in (conf or {}).items():
                    stack.enter_context(scoped_conf(self.spark, key, value))
                for name, writer in writers.items():
                    checkpoint = self.path(f"checkpoints/{name}")
                    active_queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        except StreamingQueryException as error:
            # Spark propagates only a batch error's message, but callers rely on the exception type.
            if self._refusal:
                raise self._refusal from error
            raise
        finally:
            for query in active_queries:
                query.stop()

    def keep_report(
        self,
        name: str,
        aggregated_df: DataFrame,
        build_report: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Publish a report on a low-cardinality aggregate after each batch, and return the latest.

        There is no watermark, so state is never evicted and late rows are always included.
        """
        table = self.out.table(name, build_report(aggregated_df).schema)

        def publish_report(batch_df: DataFrame, _: int) -> None:
            table.publish(build_report(batch_df))

        writer = aggregated_df.writeStream.outputMode("complete").foreachBatch(
            publish_report
        )
        self.run({name: writer}, SMALL_STATE_OPTIONS)
        return read_or_empty(table)


def read_or_empty(table: Table) -> DataFrame:
    """Read the table, or return an empty DataFrame if no micro-batch has created it yet."""
    return (
        table.read()
        if table.exists()
        else create_local_dataframe(table.spark, [], table.schema)
    )
