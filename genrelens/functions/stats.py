"""Sentiment statistics: histogram bins, deviations and the strength rule."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Histogram of sentiment: 20 bins of width 0.5 over [-5, 5]; bin i covers
# [-5 + i/2, -5 + (i+1)/2) and exactly 5 falls in the last bin.
HIST_BINS = 20
HIST_LO = -5.0
HIST_HI = 5.0

# An entity is strongly felt when |mean sentiment| exceeds this, strictly.
STRONG_THRESHOLD = 0.3


def hist_bin(x: Column | str) -> Column:
    """Bin of a sentiment value, or null outside [-5, 5].

    ``floor(2x) + 10`` keeps tiny negatives (-1e-17) in bin 9, which
    ``floor((x + 5) * 2)`` would round into bin 10.
    """
    x = F.col(x) if isinstance(x, str) else x
    return F.when(
        (x >= F.lit(HIST_LO)) & (x <= F.lit(HIST_HI)),
        F.least(F.floor(x * F.lit(2.0)) + F.lit(10), F.lit(HIST_BINS - 1)).cast("int"),
    )


def histogram_agg(x: Column | str) -> Column:
    """Aggregate: array of 20 bigint counts of ``x`` per bin; out-of-range values uncounted.

    Twenty conditional counts in one aggregate keep partial (map-side)
    aggregation, unlike collecting the values into a list.
    """
    b = hist_bin(x)
    return F.array(*[F.count_if(b == F.lit(i)) for i in range(HIST_BINS)])


def clean_std(std: Column | str, fill: Column | float | None = 0.0) -> Column:
    """A sample deviation with the undefined single-value case (NULL or NaN) replaced by ``fill``."""
    s = F.col(std) if isinstance(std, str) else std
    fill_col = fill if isinstance(fill, Column) else F.lit(fill).cast("double")
    return F.when(s.isNull() | F.isnan(s), fill_col).otherwise(s)


def is_strong(avg: Column | str, threshold: float = STRONG_THRESHOLD) -> Column:
    a = F.col(avg) if isinstance(avg, str) else avg
    return F.abs(a) > F.lit(threshold)
