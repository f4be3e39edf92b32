"""Scalar column functions: numeric reading, calendar parts, trip measures.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: ColumnOrName) -> Column:
    """NaN (and nothing else) becomes NULL, so that NULL is the one missing value."""
    c = _c(c)
    return F.when(~F.isnan(c), c)


_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def read_number(c: ColumnOrName) -> Column:
    """Decimal text to DOUBLE; surrounding blanks allowed, all other text and what isn't finite give NULL."""
    text = F.trim(_c(c).cast("string"))
    number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def clip(c: ColumnOrName, lo: float | None = None, hi: float | None = None) -> Column:
    """Clamp to [lo, hi]; NULL stays NULL (``least``/``greatest`` would return the bound)."""
    c = _c(c)
    out = c
    if lo is not None:
        out = F.when(c < lo, F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(c > hi, F.lit(hi)).otherwise(out)
    return out


def round_even(c: ColumnOrName, places: int) -> Column:
    """Half-to-even rounding."""
    return F.bround(_c(c), places)


# Day-month-year with one- or two-digit day and month, and ISO year-month-day.
_DMY = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"
_ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_date(c: ColumnOrName, formats: tuple[str, ...] = ("dmy", "iso")) -> Column:
    """Date text in the listed formats to DATE; impossible dates and other text give NULL."""
    c = F.trim(_c(c))
    parts = []
    for fmt in formats:
        if fmt == "dmy":
            parts.append(F.when(c.rlike(_DMY), F.try_to_date(c, "d-M-yyyy")))
        elif fmt == "iso":
            parts.append(F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd")))
        else:
            raise ValueError(f"unknown date format {fmt!r}")
    return F.coalesce(*parts)


def weekday0(d: ColumnOrName) -> Column:
    """Weekday 0..6 from Monday (not ``dayofweek``, where Monday is 2)."""
    return F.weekday(_c(d))


def is_weekend(day: ColumnOrName, monday: int = 0) -> Column:
    """1 for Saturday or Sunday on a 0-based (monday=0) or 1-based (monday=1) weekday, else 0; NULL gives 0."""
    sat, sun = 5 + monday, 6 + monday
    d = _c(day)
    return F.when(d.isin(sat, sun), 1).otherwise(0).cast("int")


def is_peak(hour: ColumnOrName) -> Column:
    """1 for hours 7..10 and 17..20 inclusive, else 0; NULL gives 0."""
    h = _c(hour)
    return F.when(h.between(7, 10) | h.between(17, 20), 1).otherwise(0).cast("int")


def day_part(hour: ColumnOrName) -> Column:
    """0 for [5, 12), 1 for [12, 17), 2 for [17, 21), else 3 (NULL included)."""
    h = _c(hour)
    return (
        F.when((h >= 5) & (h < 12), 0)
        .when((h >= 12) & (h < 17), 1)
        .when((h >= 17) & (h < 21), 2)
        .otherwise(3)
        .cast("int")
    )


def pressure_index(wind: ColumnOrName, humidity: ColumnOrName, minutes: ColumnOrName) -> Column:
    """Observation pressure: 0.10 windspeed + 0.02 humidity + 0.30 duration."""
    return 0.1 * _c(wind) + 0.02 * _c(humidity) + 0.3 * _c(minutes)


# Base congestion per route variant used by the trip pressure formula.
VARIANT_PRESSURE_BASE = {"A": 8.0, "B": 12.0, "C": 18.0}


def variant_base(variant: ColumnOrName) -> Column:
    v = _c(variant)
    out = None
    for key, val in VARIANT_PRESSURE_BASE.items():
        out = (F.when(v == key, F.lit(val)) if out is None else out.when(v == key, F.lit(val)))
    return out


def congestion_pressure(
    minutes: ColumnOrName, km: ColumnOrName, severity: ColumnOrName, peak: ColumnOrName,
    base: ColumnOrName,
) -> Column:
    """minutes / max(0.1, km) x (1 + 0.25 severity) x (1 + 0.2 peak) x base / 5, to 3 places."""
    km_c = _c(km)
    floor_km = F.when(km_c < 0.1, F.lit(0.1)).otherwise(km_c)
    raw = (
        _c(minutes) / floor_km * (1 + 0.25 * _c(severity)) * (1 + 0.2 * _c(peak)) * _c(base) / 5
    )
    return round_even(raw, 3)


def efficiency(metres: ColumnOrName, minutes: ColumnOrName, kind: str = "m_per_min") -> Column:
    """Three efficiency definitions: metres per minute, km per minute, or 1 / (minutes + 1e-6)."""
    m, t = _c(metres), _c(minutes)
    if kind == "m_per_min":
        return F.try_divide(m, t)
    if kind == "km_per_min":
        return F.try_divide(m / 1000.0, t)
    if kind == "inverse_minutes":
        return 1.0 / (t + 1e-6)
    raise ValueError(f"unknown efficiency kind {kind!r}")


def speed_kmph(metres: ColumnOrName, minutes: ColumnOrName) -> Column:
    """metres / minutes x 60 / 1000; division by zero gives NULL."""
    return F.try_divide(_c(metres), _c(minutes)) * 60.0 / 1000.0


def travel_minutes(km: ColumnOrName, kmph: ColumnOrName, floor_min: float = 5.0) -> Column:
    """max(floor, km / kmph x 60)."""
    t = _c(km) / _c(kmph) * 60.0
    return F.when(t < floor_min, F.lit(floor_min)).otherwise(t)


EARTH_RADIUS_M = 6_371_009.0


def haversine_m(lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371,009 m; inputs in degrees."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = p2 - p1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(a))


def latlon_text(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """'lat,lon' with 7 decimals each (a plain cast could print 1.0E-4)."""
    return F.format_string("%.7f,%.7f", _c(lat), _c(lon))
