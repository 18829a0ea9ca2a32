"""Read a landing directory as a stream and write micro-batches to a lake table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from seasonlake.session import create_isolated_session
from seasonlake.sinks.lake import LakeTable
from seasonlake.sources.files import read_options

# Late data is always accepted (no watermark), so state is never evicted and must be kept on disk.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    file_format: str = "parquet",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the files arriving in ``landing_dir`` as a stream, oldest file first.

    The session's shuffle partition count at first start permanently sets the state partition count.
    """
    session = create_isolated_session(spark, STATE_SETTINGS)
    reader = session.readStream.format(file_format).options(**read_options(file_format))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema(schema).load(landing_dir)


def start_stream(
    stream_df: DataFrame,
    table: LakeTable,
    write_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch and its batch ID to ``write_batch``, which must be idempotent.

    The query stops after processing all available data, unless ``every`` sets a trigger interval
    such as "5 minutes". The checkpoint is stored in the table's directory, so the two are always
    retained or deleted together.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(write_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{table.location}/stream-progress")
        .trigger(**trigger)
        .start()
    )
