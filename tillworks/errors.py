"""Exceptions for invalid input and failed loads."""


class RefusedInput(Exception):
    """Base class for non-retryable errors caused by invalid input."""


class MissingInput(RefusedInput, FileNotFoundError):
    """No file exists at a dataset's input path."""


class SchemaError(RefusedInput):
    """Schema validation failed: no schema, a missing column or a value of the wrong type."""


class QualityError(RefusedInput):
    """The input matches its schema but has too few rows, or too many nulls or duplicate keys."""


class LoadError(RuntimeError):
    """The stored data does not match the data submitted for loading."""


class TableNotFoundError(LookupError):
    """The requested table does not exist in the warehouse."""
