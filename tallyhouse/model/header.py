"""Validate a file's header and map an entity's fields to column positions."""

import re
from collections import Counter
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from tallyhouse.model.spec import Entity

# Date columns in a date sheet are named DD/MM/YYYY.
_DATE_COLUMN_PATTERN = re.compile(r"([0-9]{2})/([0-9]{2})/([0-9]{4})")


class HeaderIssue(NamedTuple):
    kind: str
    column_name: str | None

    def __str__(self) -> str:
        return (
            self.kind
            if self.column_name is None
            else f"{self.kind} in {self.column_name}"
        )


class Layout(NamedTuple):
    """Zero-based column positions in a record of ``width`` fields.

    ``slots`` has one position per entry in the entity's ``delivered_fields``, or -1 if the file
    omits it. For a date sheet, ``date_slots`` holds the date column positions and ``days`` their
    dates.
    """

    width: int
    slots: list[int]
    date_slots: list[int]
    days: list[date | None]


@dataclass(frozen=True)
class Header:
    entity: Entity
    names: tuple[str | None, ...]

    def date_columns(self) -> dict[int, date | None]:
        """Map each date column's position to its date, or to None if the date is invalid."""
        if not self.entity.sheet:
            return {}
        matches = (
            _DATE_COLUMN_PATTERN.fullmatch((name or "").strip(" "))
            for name in self.names
        )
        return {
            index: _try_parse_date(match)
            for index, match in enumerate(matches)
            if match
        }

    def layout(self) -> Layout:
        positions = [
            self.names.index(field.name) if field.name in self.names else -1
            for field in self.entity.delivered_fields
        ]
        dates = self.date_columns()
        return Layout(len(self.names), positions, list(dates), list(dates.values()))

    def faults(self) -> list[HeaderIssue]:
        """Return the header issues that prevent loading the file, one per column name and kind."""
        counts = Counter(self.names)
        expected = [field.name for field in self.entity.delivered_fields]
        issues = [
            HeaderIssue("repeated_column", name)
            for name, count in counts.items()
            if count > 1
        ]
        if not self.entity.sheet:
            return issues + [
                HeaderIssue("unknown_column", n) for n in counts if n not in expected
            ]

        # Date sheets allow extra columns, but a carriage return in a name means that a data record
        # was parsed as part of the header.
        issues += [
            HeaderIssue("unknown_column", name)
            for name in counts
            if "\r" in (name or "")
        ]
        dates = self.date_columns()
        invalid_dates = dict.fromkeys(
            self.names[index] for index, day in dates.items() if day is None
        )
        issues += [
            HeaderIssue("missing_column", name)
            for name in expected
            if name not in counts
        ]
        issues += [HeaderIssue("bad_date_column", name) for name in invalid_dates]
        return issues if dates else [*issues, HeaderIssue("no_date_columns", None)]

    def complaint(self) -> str | None:
        """Return all issues as a single error message, or None if the header is valid."""
        return "; ".join(map(str, self.faults())) or None


def _try_parse_date(match: re.Match) -> date | None:
    day, month, year = map(int, match.groups())
    try:
        return date(year, month, day)
    except ValueError:
        return None
