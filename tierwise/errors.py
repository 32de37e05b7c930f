"""Exceptions raised for invalid rules, tables or data."""


class RuleError(ValueError):
    """Raised when the ranking rules are incomplete or inconsistent."""


class TableError(ValueError):
    """Raised when a table cannot be used for the requested operation."""


class DataError(ValueError):
    """Raised when a table's rows fail a blocking data quality check."""
