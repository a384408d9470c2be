"""Exceptions for errors that the caller can fix, such as invalid input or settings."""


class EbbwatchError(ValueError):
    """Base exception. The CLI prints a one-line message for it instead of a stack trace."""


class SettingsError(EbbwatchError):
    """A setting is unknown, out of range or missing."""


class MissingInputError(EbbwatchError):
    """An input path contains no data."""


class SchemaError(EbbwatchError):
    """A required input column is missing or has an unsupported type."""


class TrainingDataError(EbbwatchError):
    """The log does not produce usable training examples."""


class SavedModelError(EbbwatchError):
    """A saved model is missing, incomplete or inconsistent."""
