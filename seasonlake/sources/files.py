"""Read and write dataset files, using options that round-trip rows losslessly in every format."""

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

MICROSECONDS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_RFC_4180 = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_RFC_4180, **MICROSECONDS},
    "json": MICROSECONDS,
}
_READ_OPTIONS = {
    "parquet": {},
    "csv": {
        **_RFC_4180,
        "mode": "FAILFAST",
        "enforceSchema": "false",
        # Multiline parsing makes a file unsplittable, so land large datasets as multiple files.
        "multiLine": "true",
        # With a sentinel that never matches, only unquoted empty fields are null; "" stays a string.
        "nullValue": uuid.uuid4().hex,
    },
    "json": {"mode": "FAILFAST"},
}

FILE_FORMATS = tuple(_READ_OPTIONS)


def read_options(file_format: str) -> dict[str, str]:
    """Return the reader options for ``file_format``. Malformed records fail the read."""
    if file_format not in FILE_FORMATS:
        raise ValueError(
            f"the format must be one of {FILE_FORMATS}, not {file_format!r}"
        )
    return dict(_READ_OPTIONS[file_format])


def read_files(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    schema: StructType | None = None,
) -> DataFrame:
    """Read the files at ``path``. Without a ``schema``, all CSV columns are read as strings."""
    reader = spark.read.format(file_format).options(**read_options(file_format))
    return reader.load(path, schema=schema)


def file_writer(df: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Return a writer whose output round-trips through :func:`read_files`, given ``df``'s schema."""
    return df.write.format(file_format).options(**_WRITE_OPTIONS[file_format])


def write_files(df: DataFrame, path: str, file_format: str = "parquet") -> None:
    """Write ``df`` to a new directory at ``path``."""
    file_writer(df, file_format).save(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the source table ``name`` from ``<data_dir>/<name>.parquet``."""
    return read_files(spark, f"{data_dir.rstrip('/')}/{name}.parquet")
