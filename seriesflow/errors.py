"""User-facing exceptions raised by jobs."""


class SeriesflowError(Exception):
    """Base error for a job that cannot proceed with the given input or settings."""


class InvalidSettingError(SeriesflowError, ValueError):
    """A setting, such as a model type or a date range, is invalid."""


class MissingInputError(SeriesflowError, FileNotFoundError):
    """A required input (raw files, table or model) does not exist."""


class EmptySplitError(SeriesflowError, ValueError):
    """The chronological split produced an empty training or test set."""


class TableStateError(SeriesflowError):
    """Modifying the table in its current state would corrupt it."""
