"""Column expressions used by the cleaning, feed and Gold operators.

Each takes and returns a ``Column``; none calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadlake.spec import LOCAL_ZONE


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_email(c) -> Column:
    """Trim spaces from both ends and lower-case; tabs and inner text are kept."""
    return F.lower(F.trim(_c(c)))


def proper_name(c) -> Column:
    """Trim spaces, then upper-case the first letter of each space-separated word.

    Only spaces separate words, so ``o'NEIL`` becomes ``O'neil``.
    """
    return F.initcap(F.trim(_c(c)))


def to_local(c, zone: str = LOCAL_ZONE) -> Column:
    """Zoneless UTC time to zoneless wall time in ``zone``; stays ``timestamp_ntz``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), _c(c))


def to_id(c) -> Column:
    """Text id to ``bigint``: digits with an optional ``.0``; anything else is NULL.

    ``'582'`` and ``'582.0'`` give 582; ``'582.7'``, ``''`` and ``'x'`` give NULL.
    Never passes through a double, so ids above 2^53 survive.
    """
    digits = F.regexp_extract(_c(c).cast("string"), r"^([0-9]+)(\.0)?\z", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def restrict_domain(c, allowed, other: str) -> Column:
    """Keep a value only when it is exactly one of ``allowed``; else ``other`` (NULL too)."""
    return F.when(_c(c).isin(list(allowed)), _c(c)).otherwise(F.lit(other))


def run_id_of(path) -> Column:
    """The text after ``run_id=`` in a file path, up to the next ``/``; empty if none."""
    return F.regexp_extract(_c(path), r"run_id=([^/]*)", 1)


def ntz_literal(value) -> Column:
    """A zoneless time literal, independent of the driver's and the session's zones."""
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def ingest_time(now, zone: str = LOCAL_ZONE) -> Column:
    """Processing time (zoneless UTC) as local wall time; fixed once per run by the caller."""
    return to_local(ntz_literal(now), zone)


def date_parts(ts) -> dict[str, Column]:
    """Zero-padded ``year``, ``month``, ``day`` and ``hour`` texts of a time."""
    t = _c(ts)
    return {"year": F.date_format(t, "yyyy"), "month": F.date_format(t, "MM"),
            "day": F.date_format(t, "dd"), "hour": F.date_format(t, "HH")}


def decode_object_key(key) -> Column:
    """An object key as storage events carry it (form-encoded: ``%2F``, ``+`` for space)."""
    return F.url_decode(_c(key))


def object_base_name(key) -> Column:
    """The part of an object key after its last ``/``."""
    return F.substring_index(_c(key), "/", -1)


def silver_key_of(key, bronze_prefix: str = "bronze/", silver_prefix: str = "silver/") -> Column:
    """Silver object key of a Bronze key: the leading prefix and the ``.json`` suffix change."""
    k = F.regexp_replace(_c(key), r"\.json$", ".parquet")
    return F.when(k.startswith(bronze_prefix),
                  F.concat(F.lit(silver_prefix), F.substring(k, len(bronze_prefix) + 1, 1 << 30))
                  ).otherwise(k)


def lookback_bound(ts, hours: int = 2) -> Column:
    """A watermark moved back by the late-data lookback."""
    return _c(ts) - F.make_dt_interval(F.lit(0), F.lit(hours))


def is_blank(line) -> Column:
    """A delivered line with no characters; a line of spaces is content."""
    return _c(line) == ""


def is_json_object(line) -> Column:
    """True when the line is exactly one JSON object, white space around it aside.

    ``json_object_keys`` is NULL for arrays, scalars and text that doesn't start as JSON.
    The parser stops at the end of the first value, so what follows is tested by
    putting the line inside an array and inside another object: only a single
    whole value leaves both intact.
    """
    c = _c(line)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]"))) == 1
    after = F.get_json_object(F.concat(F.lit('{"line":'), c, F.lit(',"after":1}')), "$.after") == "1"
    return F.coalesce(F.json_object_keys(c).isNotNull() & alone & after, F.lit(False))


def encode_record(*cols) -> Column:
    """A row as one JSON line; NULL fields are left out."""
    return F.to_json(F.struct(*cols))


def to_ntz(c) -> Column:
    """Feed time text (``YYYY-MM-DD HH:MM:SS[.ffffff]``) to ``timestamp_ntz``; bad text is NULL."""
    return _c(c).try_cast("timestamp_ntz")
