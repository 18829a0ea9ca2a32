"""Helpers for Spark sessions and the shared folder that stores intermediate results."""

import tempfile
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Codegen for wide tables produces methods too large to JIT-compile, so cap the method size.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Unlike legacy INT96, this encoding has statistics that support predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, none of which are required."""
    builder = SparkSession.builder.appName("seasonlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Copy the config to a new session and apply ``settings``, leaving ``spark`` unchanged."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **(settings or {})}.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    return session


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if folder := spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir():
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_temp_folder()


@cache
def _local_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="seasonlake-")


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def truncate_lineage(df: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``df`` in the shared folder, where it survives executor loss, and read it back.

    Parquet is much faster to read than a checkpoint and gives the planner accurate size statistics.
    Partition columns come last in the result.
    """
    path = scratch_folder(df.sparkSession, "step")
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame of table, column or season metadata, planned as a local relation."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
