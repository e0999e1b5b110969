"""Preview the first rows of a report."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from flowatlas.functions.text import truncate_with_ellipsis

_MIN_WIDTH = 4


def preview(
    report: DataFrame, order: Sequence[str], rows: int = 20, width: int | None = 20
) -> DataFrame:
    """Return the first ``rows`` rows sorted by ``order``, truncating strings to ``width`` unless it is None."""
    preview_df = report.orderBy(*order).limit(rows)
    if width is None:
        return preview_df
    if width < _MIN_WIDTH:
        raise ValueError(
            f"A width below {_MIN_WIDTH} leaves no room for text beside the dots."
        )
    string_columns = [name for name, dtype in report.dtypes if dtype == "string"]
    return preview_df.withColumns(
        {
            name: expr(truncate_with_ellipsis(f"`{name}`", width))
            for name in string_columns
        }
    )
