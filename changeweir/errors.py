"""Exceptions raised by jobs, so that a scheduler can distinguish bad data from a job failure."""

from __future__ import annotations

from collections.abc import Sequence


class DataValidationError(ValueError):
    """The input failed validation. Retrying will not help until the input changes."""


class EmptyInputError(DataValidationError):
    """A load that requires rows received empty input."""


class MalformedInputError(DataValidationError):
    """A strict load encountered a line that does not match the declared schema."""


class ChecksFailedError(DataValidationError):
    """One or more rules or checks failed. ``failed`` lists their names in declaration order."""

    def __init__(
        self, message: str, failed: Sequence[str] = (), batch_id: object = None
    ):
        super().__init__(message)
        self.failed = list(failed)
        self.batch_id = batch_id


class WriteConflictError(RuntimeError):
    """A concurrent writer modified the table after it was read. The job is safe to retry."""


class MaintenanceError(RuntimeError):
    """Files could not be compacted to the target size. The tables are unchanged."""
