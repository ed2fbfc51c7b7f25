"""Exceptions that fail a job before it publishes invalid data."""


class SchemaError(ValueError):
    """An input is missing required columns or has unexpected column types."""


class DataError(ValueError):
    """Rows violate a constraint that the job depends on, or stored data is inconsistent."""
