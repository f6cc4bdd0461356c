"""A table with primary key and NOT NULL constraints, which Parquet cannot enforce natively."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit

from tallyhouse.operators.columns import align_to_schema
from tallyhouse.operators.relational import any_null, sum_or_zero
from tallyhouse.warehouse.versioned import VersionedTable


@dataclass(frozen=True)
class AppendResult:
    """The result of validating a batch against the table's constraints.

    ``null_rows`` counts rows with a null key or required column. ``duplicate_rows`` counts rows
    that share their key with an existing row or another row in the batch. ``refused_by`` lists the
    violated constraints.
    """

    offered_rows: int
    null_rows: int
    duplicate_rows: int
    refused_by: tuple[str, ...]

    @property
    def accepted(self) -> bool:
        return not self.refused_by


class ConstrainedTable:
    def __init__(
        self,
        table: VersionedTable,
        primary_key: Sequence[str],
        required: Sequence[str] = (),
    ):
        self.table = table
        self._key = list(primary_key)
        self._required = list(dict.fromkeys([*primary_key, *required]))

    def append(self, batch_df: DataFrame) -> AppendResult:
        """Append the batch atomically, rejecting all of it if any row violates a constraint.

        The batch is evaluated only once, so the committed files are the ones that were validated.
        """
        draft = self.table.draft(align_to_schema(batch_df, self.table.schema))
        result = self.check(self.table.read(version=draft))
        if result.accepted:
            self.table.commit(draft)
        return result

    def check(self, batch_df: DataFrame) -> AppendResult:
        """Validate a batch without appending it. Only keys and partial counts are shuffled."""
        null_flags = {f"_null_{column}": column for column in self._required}
        flagged_df = batch_df.select(
            *self._key,
            lit(True).alias("_offered"),
            any_null(self._required).alias("_null"),
            *(isnull(column).alias(flag) for flag, column in null_flags.items()),
        )
        flags = ["_offered", "_null", *null_flags]
        key_counts_df = (
            flagged_df.unionByName(
                self.table.read().select(*self._key), allowMissingColumns=True
            )
            .groupBy(*self._key)
            .agg(
                count("*").alias("_holders"),
                *(count_if(flag).alias(flag) for flag in flags),
            )
        )
        is_duplicate = (col("_holders") > 1) & ~any_null(self._key)
        totals = key_counts_df.agg(
            sum_or_zero("_offered", where=is_duplicate).alias("_duplicates"),
            *(sum_or_zero(flag).alias(flag) for flag in flags),
        ).first()

        violations = [
            f"NOT NULL ({column})"
            for flag, column in null_flags.items()
            if totals[flag]
        ]
        if totals["_duplicates"]:
            violations.append(f"PRIMARY KEY ({', '.join(self._key)})")
        counts = totals["_offered"], totals["_null"], totals["_duplicates"]
        return AppendResult(*counts, tuple(violations))
