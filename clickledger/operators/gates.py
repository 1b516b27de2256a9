"""Data quality gates that fail a run, so the scheduler stops before bad data moves downstream."""

from pyspark.sql import Column, DataFrame

from clickledger.session import materialize


class DataQualityError(RuntimeError):
    """Raised when a data quality check fails. `report` holds the check results."""

    def __init__(self, reason: str, report: DataFrame):
        super().__init__(reason)
        self.report = report


def require(report: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Return the report if any row satisfies `condition`; otherwise raise `DataQualityError`."""
    report = materialize(report)
    if report.filter(condition).isEmpty():
        raise DataQualityError(reason, report)
    return report
