"""Column expressions for null handling, normalization and hashing."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, struct

from seasonlake.functions.names import quote_identifier


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values in the numeric column ``name`` with null."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return expr(
        f"IF(abs(double({quote_identifier(name)})) < double('inf'), {quote_identifier(name)}, NULL)"
    )


def null_if_empty(name: str) -> Column:
    """Replace empty strings in the column ``name`` with null."""
    return expr(f"nullif({quote_identifier(name)}, '')")


def normalize_code(name: str) -> Column:
    """Trim and uppercase a team or position code."""
    return expr(f"upper(trim({quote_identifier(name)}))")


def hash_columns(names: Sequence[str]) -> Column:
    """Return a 128-bit hash of the named columns as a struct of ``high`` and ``low``.

    Comparing hashes instead of rows avoids shuffling long strings. Spark's hash skips nulls, so
    a null indicator is hashed with each column to distinguish ``(x, null)`` from ``(null, x)``.
    """
    hash_inputs = [
        f"{quote_identifier(name)} IS NULL, {quote_identifier(name)}" for name in names
    ]
    return struct(
        expr(f"xxhash64('high', {', '.join(hash_inputs)})").alias("high"),
        expr(f"xxhash64('low', {', '.join(reversed(hash_inputs))})").alias("low"),
    )
