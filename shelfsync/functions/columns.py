"""Scalar Column expressions.

All of them are built from ``pyspark.sql.functions`` and stay inside
whole-stage code generation; none is a Python UDF.  Three null regimes meet in
this package and are kept apart on purpose:

* :func:`newer_than` ranks a null below every time (the source store's rule);
* fact guards use SQL three-valued logic (in :mod:`shelfsync.operators.facts`);
* :func:`article_changed` is a null-safe row comparison.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Barcode lists whose JSON text is this long or shorter are not stored.
BARCODES_MIN_JSON_LENGTH = 10

DEVICE_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def newer_than(a, b) -> Column:
    """``a`` strictly after ``b``, where a null ranks below every value.

    (later, earlier) is true, equal is false, (value, null) is true, and
    (null, value) and (null, null) are false.
    """
    a, b = _col(a), _col(b)
    return a.isNotNull() & F.coalesce(a > b, F.lit(True))


def barcodes_json(barcodes) -> Column:
    """Barcodes as compact JSON text, null unless longer than ten characters.

    The length test is on the JSON text, quotes included, so ``["123456"]``
    is dropped while ``["12","34"]`` is kept.
    """
    text = F.to_json(_col(barcodes))
    return F.when(F.length(text) > BARCODES_MIN_JSON_LENGTH, text)


def measure_default(c) -> Column:
    """A missing package size or piece volume counts as 0.0; NaN stays NaN."""
    return F.coalesce(_col(c), F.lit(0.0))


def piece_volume_decimal(c) -> Column:
    """Piece volume with three decimals, rounded half away from zero.

    Spark converts a double to a decimal through its shortest decimal text,
    so 0.0005 becomes 0.001.  NaN, infinities and values that do not fit
    become null.
    """
    return _col(c).try_cast("decimal(18,3)")


def article_changed(new_fields: list[Column], old_fields: list[Column]) -> Column:
    """True when any compared field differs; null equals null only."""
    names = [f"f{i}" for i in range(len(new_fields))]
    new = F.struct(*[c.alias(n) for c, n in zip(new_fields, names)])
    old = F.struct(*[c.alias(n) for c, n in zip(old_fields, names)])
    return ~new.eqNullSafe(old)


def _shift_to_zone(ts, zone: str) -> Column:
    return F.from_utc_timestamp(_col(ts), zone)


def snapshot_date(ts, zone: str = "UTC") -> Column:
    """Calendar date of an instant in ``zone``, whatever the session time zone."""
    micros = F.unix_micros(_shift_to_zone(ts, zone))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def device_timestamp(ts, zone: str = "UTC") -> Column:
    """The wall-clock reading of ``ts`` in ``zone``, stored as if it were UTC."""
    return _shift_to_zone(ts, zone)


def device_timestamp_text(ts, zone: str = "UTC", session_zone: str = "UTC") -> Column:
    """:func:`device_timestamp` as ``yyyy-MM-dd HH:mm:ss.SSS`` text.

    ``date_format`` renders in the session time zone, so the reading is moved
    back by that zone first.
    """
    reading = _shift_to_zone(ts, zone)
    if session_zone != "UTC":
        reading = F.to_utc_timestamp(reading, session_zone)
    return F.date_format(reading, DEVICE_TS_FORMAT)


def integer_volume(qty) -> Column:
    """Summed quantity as INT, truncated toward zero; NaN or overflow give null."""
    return _col(qty).try_cast("int")
