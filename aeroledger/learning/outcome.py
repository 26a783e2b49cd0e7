"""Result type returned by the machine learning jobs."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from aeroledger.sinks.folders import write_table

log = logging.getLogger(__name__)

_MAX_LOGGED_ROWS = 20


@dataclass(frozen=True)
class ModelResult:
    """A model's output `rows` and a small `report` of evaluation metrics."""

    rows: DataFrame
    report: DataFrame

    def publish_report(self, output: str) -> DataFrame:
        """Write the report to `<output>/report`, log it, and return the rows."""
        written_report = write_table(self.report, f"{output}/report")
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s/report: %s",
                output,
                [row.asDict() for row in written_report.take(_MAX_LOGGED_ROWS)],
            )
        return self.rows
