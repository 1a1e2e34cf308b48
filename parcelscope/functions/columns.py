"""Scalar column expressions: values, postal areas, street names, points, hashes.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zoning classes the valuation panel leaves out, as exact text.  'Historial Area'
# is the misspelling the tax report uses; the correctly spelled 'Historical Area'
# stays in the panel.
EXCLUDED_ZONING = ("Industrial", "Historial Area", "Other", "Limited Agriculture")

# Rewrites that bring a register street name into the tax report's form, applied
# in order: a final PLACE, SQUARE or AV is shortened or lengthened, then a
# leading W or E direction word moves to the end.
STREET_RULES = (
    ("PLACE$", "PL"),
    ("SQUARE$", "SQ"),
    ("AV$", "AVE"),
    ("(?s)^([WE]) (.*)$", "$2 $1"),
)

# Canadian postal code: letter, digit, letter, one blank, digit, letter, digit.
POSTAL_CODE_PATTERN = r"^[A-Z][0-9][A-Z] [0-9][A-Z][0-9]\z"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def kept_zoning(zoning: str | Column = "zoning_classification",
                excluded: Sequence[str] = EXCLUDED_ZONING) -> Column:
    """True for a zoning class the panel keeps; NULL zoning is not kept."""
    z = col(zoning)
    return z.isNotNull() & ~z.isin(list(excluded))


def excluded_zoning(zoning: str | Column = "zoning_classification",
                    excluded: Sequence[str] = EXCLUDED_ZONING) -> Column:
    """True for NULL zoning or one of the excluded classes, exactly as text."""
    z = col(zoning)
    return z.isNull() | z.isin(list(excluded))


def total_value(land: str | Column = "current_land_value",
                improvement: str | Column = "current_improvement_value") -> Column:
    """Land plus improvement value; NULL when either part is NULL."""
    return col(land) + col(improvement)


def previous_total(land: str | Column = "previous_land_value",
                   improvement: str | Column = "previous_improvement_value") -> Column:
    return col(land) + col(improvement)


def postal_prefix(code: str | Column = "property_postal_code") -> Column:
    """Forward sortation area: first three characters, untrimmed, case kept."""
    return F.substring(col(code), 1, 3)


def is_bad_postal(code: str | Column = "property_postal_code") -> Column:
    """True unless the code is exactly ``A9A 9A9`` in upper case (NULL is bad)."""
    c = col(code)
    return F.coalesce(~c.rlike(POSTAL_CODE_PATTERN), F.lit(True))


def normalize_street(street: str | Column, rules: Iterable[tuple[str, str]] = STREET_RULES) -> Column:
    """Register street name rewritten into the tax report's form.

    Rules are case-sensitive, need no word boundary and leave lower-case text
    alone: ``W 10TH AV`` becomes ``10TH AVE W`` and ``MARKETPLACE`` becomes
    ``MARKETPL``.
    """
    out = col(street)
    for pattern, replacement in rules:
        out = F.regexp_replace(out, pattern, replacement)
    return out


def clean_street(street: str | Column) -> Column:
    """Street in upper case, non-breaking spaces as blanks, without outer blanks."""
    return F.trim(F.translate(F.upper(col(street)), "\u00a0", " "))


def split_geo_point(point: str | Column) -> tuple[Column, Column]:
    """Latitude and longitude of ``"lat, lon"`` text, split at the first ``", "``.

    A missing or non-numeric part gives NULL.
    """
    parts = F.split(col(point), ", ", 2)
    lat = F.try_element_at(parts, F.lit(1)).try_cast("double")
    lon = F.try_element_at(parts, F.lit(2)).try_cast("double")
    return lat, lon


def address_query(civic_number: str | Column, street: str | Column, suffix: str = "") -> Column:
    """Geocoder query text ``"<civic> <street>"``, optionally with a city suffix."""
    parts = [col(civic_number).cast("string"), F.lit(" "), col(street)]
    if suffix:
        parts.append(F.lit(suffix))
    return F.concat(*parts)


def hash32(text: Column) -> Column:
    """First 32 bits of the MD5 of ``text`` as an unsigned number (a bigint)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: int | str, *parts: Column) -> Column:
    """``hash32`` of ``"<seed>:<part1>:<part2>..."``, NULL parts taken as ''."""
    pieces: list[Column] = [F.lit(str(seed))]
    for p in parts:
        pieces += [F.lit(":"), F.coalesce(p.cast("string"), F.lit(""))]
    return hash32(F.concat(*pieces))


def planar_distance(lat: Column, lon: Column, s_lat: Column, s_lon: Column) -> Column:
    """Euclidean distance in plain degrees, NULL when a coordinate is NULL."""
    return F.sqrt((lat - s_lat) * (lat - s_lat) + (lon - s_lon) * (lon - s_lon))
