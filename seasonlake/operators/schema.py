"""Additive schema evolution: columns are added, never dropped, and keep their original type.

These functions operate only on schemas, so their cost is independent of the row count.
"""

import zlib
from collections.abc import Iterable

from pyspark.sql.types import NullType, StringType, StructField, StructType

from seasonlake.conventions import LOAD_TIMESTAMP_COLUMN, WRITE_ID_COLUMN
from seasonlake.errors import IncompatibleBatch
from seasonlake.functions.casts import can_cast


def resolve_stored_names(names: Iterable[str], table: StructType) -> list[str]:
    """Return the names under which a batch's columns are stored in ``table``.

    Source names are case-sensitive, but Spark's catalog is not. The first spelling seen keeps its
    name, and one that differs only in case is suffixed with a checksum of its exact spelling. Names
    reserved by the lake, or that would trigger Spark SQL variable substitution, are also suffixed.
    """
    source_to_stored = {restore_source_name(name): name for name in table.names}
    canonical_names = {
        LOAD_TIMESTAMP_COLUMN: LOAD_TIMESTAMP_COLUMN,
        **{name.lower(): name for name in table.names},
        WRITE_ID_COLUMN: None,
    }

    def assign_name(name: str) -> str:
        is_available = (
            "${" not in name and canonical_names.setdefault(name.lower(), name) == name
        )
        return name if is_available else _escape_name(name)

    return [
        source_to_stored.get(name) or assign_name(name)
        for name in map(restore_source_name, names)
    ]


def restore_source_name(stored: str) -> str:
    """Return a stored column's exact source name, removing a suffix only if its checksum matches."""
    stem = stored.rpartition("_")[0]
    return next(
        (n for n in (stem, stem.replace("$_{", "${")) if _escape_name(n) == stored),
        stored,
    )


def _escape_name(name: str) -> str:
    return name.replace("${", "$_{") + f"_{zlib.crc32(name.encode()):08x}"


def new_columns(table: StructType, batch: StructType) -> list[StructField]:
    """Return the columns that ``batch`` would add to ``table``, as nullable fields in batch order.

    Only names are compared. A ``NullType`` column is added as a string, which can hold any value.
    """
    existing_columns = set(table.names)
    return [
        StructField(
            name, StringType() if field.dataType == NullType() else field.dataType
        )
        for name, field in zip(
            resolve_stored_names(batch.names, table), batch.toNullable(), strict=True
        )
        if name not in existing_columns
    ]


def check_types(table: StructType, batch: StructType) -> None:
    """Raise :class:`IncompatibleBatch` if any shared column cannot be cast to its stored type."""
    stored_types = {field.name: field.dataType for field in table}
    conflicts = {
        name: (field.dataType.simpleString(), stored_types[name].simpleString())
        for name, field in zip(
            resolve_stored_names(batch.names, table), batch, strict=True
        )
        if name in stored_types and not can_cast(field.dataType, stored_types[name])
    }
    if conflicts:
        raise IncompatibleBatch(conflicts)


def evolve_schema(table: StructType, batch: StructType) -> StructType:
    """Return ``table`` extended with the new columns of ``batch``. Raises on incompatible types."""
    check_types(table, batch)
    return StructType([*table, *new_columns(table, batch)])


def without_load_timestamp(schema: StructType) -> StructType:
    """Return ``schema`` without the load timestamp column, which every run overwrites anyway."""
    return StructType(
        [field for field in schema if field.name != LOAD_TIMESTAMP_COLUMN]
    )
