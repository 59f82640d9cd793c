"""Similarity of two sentiment distributions: Gaussian overlap and weighted Jaccard."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Masses are measured on this interval.
OVERLAP_LO = -10.0
OVERLAP_HI = 10.0

# Coefficients of Hart's double-precision rational approximation of the
# standard normal distribution function (as published by West, 2005):
# numerator and denominator polynomials in |z|, highest power first, the
# switch point to the continued fraction, and sqrt(2*pi).
HART_NUM = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
HART_DEN = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
HART_SWITCH = 7.07106781186547
SQRT_2PI = 2.506628274631


def _horner(a: Column, coefs: tuple[float, ...]) -> Column:
    acc = F.lit(coefs[0])
    for c in coefs[1:]:
        acc = acc * a + F.lit(c)
    return acc


def normal_cdf(z: Column | str) -> Column:
    """Standard normal distribution function, accurate to about 1e-14, as a column expression."""
    z = F.col(z) if isinstance(z, str) else z
    a = F.abs(z)
    e = F.exp(-a * a / F.lit(2.0))
    near = e * _horner(a, HART_NUM) / _horner(a, HART_DEN)
    frac = a + F.lit(4.0) / (a + F.lit(0.65))
    frac = a + F.lit(3.0) / frac
    frac = a + F.lit(2.0) / frac
    frac = a + F.lit(1.0) / frac
    far = e / frac / F.lit(SQRT_2PI)
    tail = F.when(a > F.lit(37.0), F.lit(0.0)).when(a < F.lit(HART_SWITCH), near).otherwise(far)
    return F.when(z > F.lit(0.0), F.lit(1.0) - tail).otherwise(tail)


def _normal_mass(z: np.ndarray) -> np.ndarray:
    """``normal_cdf`` of an array."""
    a = np.abs(z)
    e = np.exp(-a * a / 2)
    frac = a + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        frac = a + k / frac
    tail = np.where(a < HART_SWITCH, e * np.polyval(HART_NUM, a) / np.polyval(HART_DEN, a), e / frac / SQRT_2PI)
    tail[a > 37] = 0
    return np.where(z > 0, 1 - tail, tail)


def overlap_area(m1: np.ndarray, s1: np.ndarray, m2: np.ndarray, s2: np.ndarray, lo: float, hi: float) -> np.ndarray:
    """Area under the lower of the densities N(m1, s1) and N(m2, s2) on [lo, hi], for deviations above 0.

    The curves cross where ``a x^2 + b x + c = 0``; between the
    crossings the wider curve is the lower one, outside them the narrower
    one. With equal deviations there is one crossing at the midpoint, left
    of which the higher-mean curve is lower. Identical curves score their
    mass on [lo, hi]. Clamping the crossings to [lo, hi] turns every case
    into three segments, each the mass of one curve.
    """
    with np.errstate(all="ignore"):
        a = 1 / (2 * s1 * s1) - 1 / (2 * s2 * s2)
        b = m2 / (s2 * s2) - m1 / (s1 * s1)
        c = m1 * m1 / (2 * s1 * s1) - m2 * m2 / (2 * s2 * s2) - np.log(s2 / s1)
        q = -(b + np.where(b < 0, -1.0, 1.0) * np.sqrt(np.maximum(b * b - 4 * a * c, 0))) / 2
        two, one = a != 0, (a == 0) & (b != 0)
        r1, r2, single = q / a, np.where(q != 0, c / q, 0.0), -c / b
        cross = lambda pick: np.clip(np.where(two, pick(r1, r2), np.where(one, single, hi)), lo, hi)
        p1, p2 = cross(np.minimum), cross(np.maximum)
        # whether the first curve is the lower one left of, between and right of the crossings
        left = np.where(two, s1 < s2, ~one | (m1 > m2))
        middle = np.where(two, s1 >= s2, left)
        right = np.where(two, left, ~one | (m1 <= m2))
        area = np.zeros(len(m1))
        for first, start, end in ((left, lo, p1), (middle, p1, p2), (right, p2, hi)):
            m, s = np.where(first, m1, m2), np.where(first, s1, s2)
            area += _normal_mass((end - m) / s) - _normal_mass((start - m) / s)
        return area


def with_gaussian_overlap(
    df: DataFrame,
    m1: str,
    s1: str,
    m2: str,
    s2: str,
    out: str = "similarity",
    lo: float = OVERLAP_LO,
    hi: float = OVERLAP_HI,
) -> DataFrame:
    """Add ``out``: similarity of N(m1, s1) and N(m2, s2).

    If either deviation is 0 or null the similarity is ``1 - |m1 - m2|`` (it can be
    negative). Otherwise it is the area under the lower of the two densities
    on [lo, hi], see ``overlap_area``. It is computed for a batch of rows at a
    time: as a column expression it is too long for the JVM to compile, and
    takes many times as long.
    """
    @F.arrow_udf("double")
    def similarity(m1: pa.Array, s1: pa.Array, m2: pa.Array, s2: pa.Array) -> pa.Array:
        unknown = pc.or_(m1.is_null(), m2.is_null()).to_numpy(zero_copy_only=False)
        a, s, b, t = (pc.fill_null(x, 0.0).to_numpy(zero_copy_only=False) for x in (m1, s1, m2, s2))
        found = 1 - np.abs(a - b)
        curved = np.flatnonzero((s != 0) & (t != 0) & ~unknown)
        found[curved] = overlap_area(a[curved], s[curved], b[curved], t[curved], lo, hi)
        return pa.array(found, pa.float64(), mask=unknown)

    return df.withColumn(out, similarity(*[F.col(c).cast("double") for c in (m1, s1, m2, s2)]))


def weighted_jaccard(h1: Column | str, h2: Column | str) -> Column:
    """Smoothed weighted Jaccard of two count arrays: (1 + sum min) / (1 + sum max).

    Compared over the shorter length; two empty arrays score 1.
    """
    @F.arrow_udf("double")
    def similarity(h1: pa.Array, h2: pa.Array) -> pa.Array:
        unknown = pc.or_(h1.is_null(), h2.is_null()).to_numpy(zero_copy_only=False)
        sizes = [pc.fill_null(pc.list_value_length(h), 0).to_numpy(zero_copy_only=False) for h in (h1, h2)]
        shared = np.minimum(*sizes)
        place = np.arange(shared.max(initial=0))
        inside = place < shared[:, None]
        counts = np.zeros((2, *inside.shape), dtype=np.int64)
        for side, h, n in zip(counts, (h1, h2), sizes):
            side[inside] = h.flatten().to_numpy(zero_copy_only=False)[((np.cumsum(n) - n)[:, None] + place)[inside]]
        return pa.array((1.0 + counts.min(axis=0).sum(axis=1)) / (1.0 + counts.max(axis=0).sum(axis=1)), mask=unknown)

    return similarity(*[F.col(h) if isinstance(h, str) else h for h in (h1, h2)])
