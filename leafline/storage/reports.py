"""Data quality reporting for invalid input."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from leafline.storage.scratch import materialize
from leafline.storage.table import Table

log = logging.getLogger(__name__)

# Maximum number of items listed in a log line or error message. The full report contains all of them.
MAX_PROBLEMS_IN_MESSAGE = 10


class BadInputError(ValueError):
    """Raised for invalid input in strict mode. ``problems`` lists every invalid item."""

    def __init__(self, message: str, problems_df: DataFrame):
        super().__init__(message)
        self.problems = problems_df


@dataclass(frozen=True)
class Reporter:
    """Logs input problems, or raises if ``strict``. Saves each report as a table under ``folder`` if one is given."""

    folder: str | None = None
    strict: bool = False

    def keep(self, name: str, report_df: DataFrame) -> DataFrame:
        """Materialize a report and return a DataFrame backed by the stored copy."""
        if self.folder is None:
            return materialize(report_df)
        table = Table(report_df.sparkSession, f"{self.folder}/{name}")
        table.overwrite(report_df)
        return table.read()

    def problems(self, name: str, problems_df: DataFrame) -> DataFrame:
        """Store and report problems, given as two columns: the invalid item and the failure reason."""
        return self._announce(name, self.keep(name, problems_df))

    def season_problems(
        self, name: str, problems_df: DataFrame, seasons: Collection[int]
    ) -> DataFrame:
        """Report problems for the given seasons only. Like ``problems``, but expects a third column, ``py``.

        Results from earlier runs for other seasons are preserved in the stored report.
        """
        if self.folder is None:
            return self.problems(name, problems_df.drop("py"))
        table = Table(
            problems_df.sparkSession, f"{self.folder}/{name}", partition_by=["py"]
        )
        table.overwrite_partitions(problems_df, {(py,) for py in seasons})
        return self._announce(name, table.read().drop("py"))

    def within(self, subfolder: str) -> "Reporter":
        """Return a reporter scoped to ``subfolder``, so that it cannot overwrite this reporter's tables."""
        return Reporter(self.folder and f"{self.folder}/{subfolder}", self.strict)

    def _announce(self, name: str, problems_df: DataFrame) -> DataFrame:
        examples = problems_df.orderBy(*problems_df.columns).take(
            MAX_PROBLEMS_IN_MESSAGE
        )
        if examples:
            total = (
                len(examples)
                if len(examples) < MAX_PROBLEMS_IN_MESSAGE
                else problems_df.count()
            )
            summary = ", ".join(f"{item} ({reason})" for item, reason in examples)
            message = f"{total} {name.replace('_', ' ')}: {summary}{', ...' if total > len(examples) else ''}"
            if self.folder is not None:
                message += f" (all are listed in {self.folder}/{name})"
            if self.strict:
                raise BadInputError(message, problems_df)
            log.warning(message)
        return problems_df


LENIENT = Reporter()
STRICT = Reporter(strict=True)
