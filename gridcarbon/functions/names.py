"""Column expressions for landing file names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chunk starts appear in file names in these UTC forms (colons may be
# percent-encoded, which base_name decodes first).
CHUNK_START_FORMATS = ["yyyyMMdd'T'HHmmss", "yyyy-MM-dd'T'HH:mm:ss"]

# Compact UTC form used when this library names a chunk file (no colons).
LANDING_TIME_FORMAT = "yyyyMMdd'T'HHmmss"


def base_name(path: Column) -> Column:
    """Text after the last '/', percent-decoded ('+' stays a plus sign)."""
    last = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.try_url_decode(F.replace(last, F.lit("+"), F.lit("%2B")))


def utc_instant(text: Column, formats: list[str]) -> Column:
    """Parse zone-less text as a UTC instant with the first matching format.

    A literal 'Z' is appended so the result does not depend on the session
    time zone; text no format accepts gives null.
    """
    with_zone = F.concat(text, F.lit("Z"))
    return F.coalesce(*[F.try_to_timestamp(with_zone, F.lit(fmt + "X")) for fmt in formats])


def chunk_name_parts(file_name: Column) -> dict[str, Column]:
    """Series code, region, resolution and chunk start from a chunk file name.

    ``{code}_{region}_{resolution}_{chunk start}_.json``, at any folder depth.
    """
    parts = F.split(base_name(file_name), "_")
    return {
        "filter_code": F.get(parts, 0),
        "region": F.get(parts, 1),
        "resolution": F.get(parts, 2),
        "chunk_start": utc_instant(F.get(parts, 3), CHUNK_START_FORMATS),
    }


def utc_text(ts: Column, fmt: str) -> Column:
    """Format an instant in UTC, whatever the session time zone."""
    from gridcarbon.functions.timefns import utc_wall_clock
    return F.date_format(utc_wall_clock(ts), fmt)
