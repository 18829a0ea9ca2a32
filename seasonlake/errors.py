"""Exceptions that callers can handle."""

from datetime import datetime


class IncompatibleBatch(ValueError):
    """A batch has columns that cannot be cast to the target table's types."""

    def __init__(self, conflicts: dict[str, tuple[str, str]]):
        """``conflicts`` maps each incompatible column to its batch type and its table type."""
        self.columns = sorted(conflicts)
        details = "; ".join(
            f"column {name!r} is {batch_type} in the batch but {table_type} in the table"
            for name, (batch_type, table_type) in sorted(conflicts.items())
        )
        super().__init__(f"batch refused: {details}")


class RunStopped(RuntimeError):
    """A run stopped because a dataset failed. Pass ``run_time`` as ``resume_from`` to resume."""

    def __init__(self, dataset: str, run_time: datetime):
        self.dataset = dataset
        self.run_time = run_time
        super().__init__(
            f"the run of {run_time.isoformat()} stopped at dataset {dataset!r}"
        )


class WriteFailed(RuntimeError):
    """A task failed while reading or writing rows. No rows were committed to the target table."""
