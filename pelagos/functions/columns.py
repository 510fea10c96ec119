"""Scalar Column helpers.

Each helper returns a ``Column`` built from Spark built-ins, so it stays in
whole-stage code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent. Anything else is not a number.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_or_null(c: Column | str) -> Column:
    """The value where it is finite; null for null, NaN and +-infinity."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def cell_key(coord: Column | str, cells_per_degree: int = 10) -> Column:
    """Integer grid key of a coordinate: ``coord * cells_per_degree`` rounded
    half away from zero. Keys avoid the decimal-rounding drift of rounding the
    coordinate itself; ``key / cells_per_degree`` is the cell centre."""
    return F.round(_col(coord) * F.lit(cells_per_degree), 0).try_cast("int")


def key_to_coord(key: Column | str, cells_per_degree: int = 10) -> Column:
    return _col(key).cast("double") / F.lit(float(cells_per_degree))


def lenient_int(text: Column | str) -> Column:
    """Parse free text as an integer the lenient way: trimmed, read as a
    decimal number and rounded half away from zero ('2015.0' -> 2015,
    '07' -> 7, '6.7' -> 7). Anything that is not a number gives null."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    d = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_TEXT) & ~F.isnan(d), F.round(d, 0)).try_cast("int")


def safe_round(c: Column | str, digits: int = 1) -> Column:
    """Round for publication: null for null, NaN and infinities; otherwise the
    exact binary value rounded to ``digits`` decimals with exact halves to
    even (0.15 -> 0.1, 0.25 -> 0.2, 0.35 -> 0.3), and never -0.0."""
    v = finite_or_null(c)
    text = F.regexp_replace(F.format_number(v, digits), ",", "")
    return text.cast("double") + F.lit(0.0)


def month_key(year: Column | str, month: Column | str) -> Column:
    """Zero-padded 'YYYY-MM' text of a year and month."""
    return F.format_string("%04d-%02d", _col(year), _col(month))


def month_spine(start_ym: str, end_ym: str) -> Column:
    """Array of every 'YYYY-MM' from ``start_ym`` to ``end_ym`` inclusive;
    empty when the start is after the end."""
    d0 = F.to_date(F.lit(f"{start_ym}-01"))
    d1 = F.to_date(F.lit(f"{end_ym}-01"))
    seq = F.sequence(d0, d1, F.expr("interval 1 month"))
    months = F.transform(seq, lambda d: F.date_format(d, "yyyy-MM"))
    return F.when(d0 <= d1, months).otherwise(F.array().cast("array<string>"))


def bbox_centre(ring: Column | str, digits: int = 4) -> tuple[Column, Column]:
    """Centre of the bounding box of a ring of [lng, lat] points, rounded to
    ``digits`` decimals. This is the box centre, not the area centroid."""
    ring = _col(ring)
    xs = F.transform(ring, lambda p: p[0])
    ys = F.transform(ring, lambda p: p[1])
    lng = (F.array_min(xs) + F.array_max(xs)) / F.lit(2.0)
    lat = (F.array_min(ys) + F.array_max(ys)) / F.lit(2.0)
    return safe_round(lng, digits), safe_round(lat, digits)


def nearest_on_sorted(axis: Column, value: Column) -> Column:
    """The element of ``axis``, an ascending array, that is nearest to
    ``value``: the lower one in a tie, the end for a value beyond it.

    A binary search inside the row, so that raw values need neither a join
    nor a sort. Arrays of up to 65,535 elements are searched in full."""
    steps = F.array(*[F.lit(1 << k) for k in range(15, -1, -1)])
    # The number of elements up to the value, found from its highest bit down.
    below = F.aggregate(
        steps, F.lit(0), lambda found, step: F.when(F.get(axis, found + step - 1) <= value, found + step).otherwise(found)
    )

    def nearer(i: Column) -> Column:
        low, high = F.get(axis, i - 1), F.get(axis, i)
        return F.when(low.isNull(), high).when(high.isNull() | (value - low <= high - value), low).otherwise(high)

    return F.transform(F.array(below), nearer)[0]
