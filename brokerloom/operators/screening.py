"""Row-level validation results, so that one plan feeds both a table and its quarantine."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ValidationResult:
    """Parsed rows with two extra columns: the ``raw`` input struct and a rejection ``reason`` (null if accepted)."""

    rows: DataFrame

    def reject(self, condition: Column, reason: str) -> ValidationResult:
        """Reject rows matching ``condition``. Already rejected rows keep their original reason."""
        return ValidationResult(
            self.rows.withColumn(
                "reason", F.coalesce("reason", F.when(condition, reason))
            )
        )

    def without_spare_raw(self) -> ValidationResult:
        """Set ``raw`` to null for accepted rows. Call only after the last validation check."""
        return ValidationResult(
            self.rows.withColumn("raw", F.expr("IF(reason IS NULL, NULL, raw)"))
        )

    def accepted(self) -> DataFrame:
        """Return the accepted rows with their parsed values."""
        return self.rows.filter("reason IS NULL").drop("raw", "reason")

    def rejected(self) -> DataFrame:
        """Return the rejected rows with their raw values and rejection reason."""
        return self.rows.filter("reason IS NOT NULL").select("raw.*", "reason")
