"""Backfill utilities that replay stored tables through a streaming job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor
from pyspark.sql.streaming import DataStreamWriter

from tilekin.session import new_scratch_path, clone_session
from tilekin.sources import filesystem
from tilekin.sources.outputs import writer_options
from tilekin.sources.tables import ROW_ADDRESS, read_table_stream, read_table


def catch_up(job: DataStreamWriter) -> None:
    """Run a streaming job from its checkpoint and block until all available data is processed."""
    job.trigger(availableNow=True).start().awaitTermination()


class StreamReplayer:
    """Replays tables into streaming source directories in chunks, preserving data and stored order.

    The job runs once per chunk (a delivery) and stops after processing the available data, as it would
    under a scheduler. Every run after the first therefore restarts from the job's checkpoint.
    """

    def __init__(self, spark: SparkSession, data_dir: str, deliveries: int = 3):
        self._spark = spark
        self._data_dir = data_dir
        self._deliveries = deliveries
        self._folder = new_scratch_path(spark, "replay")
        self._tables: list[str] = []

    def stream(self, table_name: str) -> DataFrame:
        """Stage `table_name` for replay and return the streaming DataFrame that will read it."""
        # Allow a concurrent writer per delivery partition so tasks can write without buffering and sorting.
        writer_conf = {
            "spark.sql.maxConcurrentOutputFileWriters": str(self._deliveries + 1)
        }
        source_df = read_table(
            clone_session(self._spark, writer_conf),
            self._data_dir,
            table_name,
            addressed=True,
        )
        landing_dir = f"{self._folder}/delivered/{table_name}"
        filesystem.make_folder(self._spark, landing_dir)
        stream_df = read_table_stream(self._spark, landing_dir, table_name)

        row_index = col(ROW_ADDRESS)["row_index"]
        max_rows_per_file = (source_df.agg(F.max(row_index)).first()[0] or 0) + 1
        delivery_col = floor(row_index * self._deliveries / max_rows_per_file).alias(
            "delivery"
        )
        writer = source_df.select(*stream_df.columns, delivery_col).write.partitionBy(
            "delivery"
        )
        writer.options(**writer_options(source_df)).parquet(
            f"{self._folder}/waiting/{table_name}"
        )
        self._tables.append(table_name)
        return stream_df

    def run(self, job: DataStreamWriter) -> None:
        """Move the staged deliveries into the source directories one at a time, running `job` after each."""
        for delivery_id in range(self._deliveries):
            for table_name in self._tables:
                staged_path = (
                    f"{self._folder}/waiting/{table_name}/delivery={delivery_id}"
                )
                if filesystem.exists(self._spark, staged_path):
                    filesystem.move(
                        self._spark,
                        staged_path,
                        f"{self._folder}/delivered/{table_name}/{delivery_id}",
                    )
            catch_up(job)
