"""Reporting dates from epoch-microsecond timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def local_date(micros: Column | str, zone: str) -> Column:
    """Calendar date of an epoch-microsecond instant in `zone`.

    The instant becomes a UTC wall-clock time without zone, which is then converted to the
    reporting zone, so the Spark session's own time zone never enters the result.
    """
    micros = F.col(micros) if isinstance(micros, str) else micros
    utc_wall = F.timestamp_add("MICROSECOND", micros, _epoch())
    return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall))


def epoch_micros(ts: Column | str) -> Column:
    """Epoch microseconds of a zone-aware timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_micros(ts)
