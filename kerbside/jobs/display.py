"""Console output helpers for jobs. Values are never truncated."""

from pyspark.sql import DataFrame

PREVIEW_ROWS = 10


def preview(title: str, df: DataFrame, num_rows: int = PREVIEW_ROWS) -> None:
    """Print a title and the first ``num_rows`` rows of a DataFrame of any size."""
    print(title)
    df.show(num_rows, truncate=False)


def show(title: str, report: DataFrame) -> None:
    """Print a title and every row of an already materialized report."""
    preview(title, report, report.count())
