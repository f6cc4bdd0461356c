"""Exceptions raised when a load is rejected."""


class LoadError(Exception):
    """A load was rejected. ``subject`` is the affected file, or the table if there is no file."""

    def __init__(self, subject: str, reason: str):
        super().__init__(f"{subject}: {reason}")
        self.subject = subject
        self.reason = reason


class MalformedFileError(LoadError):
    """The file's header or one of its records does not match the declared schema."""


class InvalidValueError(LoadError):
    """Input rows contain text that is too long, or values that do not fit their column's type."""

    def __init__(
        self, subject: str, columns: list[str], too_long_rows: int, bad_value_rows: int
    ):
        counts = f"rows with text too long: {too_long_rows:,}, with bad values: {bad_value_rows:,}"
        super().__init__(subject, f"values do not fit {', '.join(columns)} ({counts})")
        self.columns = columns
        self.too_long_rows = too_long_rows
        self.bad_value_rows = bad_value_rows


class RowCountMismatchError(LoadError):
    """The row count in storage differs from the number of rows written."""


class ConstraintViolationError(Exception):
    """Rows were rejected because of a duplicate primary key or a null in a required column."""
