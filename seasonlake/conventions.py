"""Column names and defaults shared across the loader."""

SEASON_COLUMN = "season"
"""The column by which a periodic dataset is fetched, committed and partitioned."""

LOAD_TIMESTAMP_COLUMN = "_date_loaded"
"""The column that holds the start time of the run that wrote a row."""

WRITE_ID_COLUMN = "_write"
"""The lake table partition column that identifies the append or delivery that wrote a row."""

DEFAULT_NAMESPACE = "lake"
STAGING_SUFFIX = "_staging"

DEFAULT_SEASONS = range(1999, 2025)
"""The seasons loaded by default. The end of the range is exclusive."""
