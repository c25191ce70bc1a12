"""A mergeable sketch for cheap quantiles.

It aggregates partially on every task and merges small fixed-size states, so it costs one pass with no shuffle of raw
values, whatever the skew of the grouping key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rank accuracy of the quantile sketch: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_quantiles(column: str | Column, fractions: Sequence[float], accuracy: int = QUANTILE_ACCURACY) -> Column:
    """Array of approximate quantiles (Greenwald-Khanna), NULL when there is no non-NULL value."""
    return F.percentile_approx(column, list(fractions), accuracy)
