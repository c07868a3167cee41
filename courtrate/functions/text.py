"""Column expressions for cleaning and parsing raw season lines.

All are built-in Spark expressions, so they run inside whole-stage code
generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A character above U+0020: a line without one is blank.
_VISIBLE = r"[^\x00-\x20]"
# Characters U+0020 and below at either end of a field.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"
# Optionally signed whole number.
_WHOLE_BODY = r"[+-]?+[0-9]++"
# Optionally signed decimal such as 12, 5. or .434; no exponent, NaN or infinity.
_DECIMAL_BODY = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)"
_WHOLE = r"^" + _WHOLE_BODY + r"\z"
_DECIMAL = r"^" + _DECIMAL_BODY + r"\z"
_PAD = r"[\x00-\x20]*+"


def record_pattern(text_positions, int_positions, decimal_positions) -> str:
    """One anchored regex for a whole quote-free line of comma-separated fields.

    Every listed position must hold its kind of value (padding of characters
    U+0020 and below allowed); text positions may hold anything but a comma;
    further fields are ignored.  One match per line replaces a check per field,
    and possessive quantifiers keep a failing match linear in the line length.
    """
    kinds = {p: "[^,]*+" for p in text_positions}
    kinds.update({p: _PAD + _WHOLE_BODY + _PAD for p in int_positions})
    kinds.update({p: _PAD + _DECIMAL_BODY + _PAD for p in decimal_positions})
    body = ",".join(kinds[p] for p in range(max(kinds) + 1))
    return r"(?s)^" + body + r"(?:,.*)?\z"


def is_blank(line: Column) -> Column:
    """True when every character is U+0020 or below (the empty line too)."""
    return ~line.rlike(_VISIBLE)


def is_header(line: Column) -> Column:
    """True for a header line: it starts with ``Rk`` (case-sensitive, untrimmed)."""
    return line.startswith("Rk")


def is_kept(line: Column) -> Column:
    """Lines that cleaning keeps: not blank and not a header."""
    return ~is_blank(line) & ~is_header(line)


def strip_marker(line: Column) -> Column:
    """Remove every ``*`` (the data marks some names with it)."""
    return F.replace(line, F.lit("*"), F.lit(""))


def fill_empty_fields(line: Column) -> Column:
    """Turn each empty field that has a comma on both sides into ``0``.

    One pass fills every second field of a run of empty ones, and another the
    rest. An empty first or last field stays empty.
    """
    empty, filled = F.lit(",,"), F.lit(",0,")
    return F.replace(F.replace(line, empty, filled), empty, filled)


def count_filled_fields(line: Column) -> Column:
    """Number of empty interior fields ``fill_empty_fields`` turns into ``0``."""
    return F.size(F.regexp_extract_all(line, F.lit(",(?=,)"), 0))


def clean_line(line: Column) -> Column:
    return fill_empty_fields(strip_marker(line))


def unquote(line: Column) -> Column:
    """Remove every ``"``."""
    return F.replace(line, F.lit('"'), F.lit(""))


def split_fields(line: Column) -> Column:
    """Remove every ``"`` and split on commas, keeping trailing empty fields."""
    return F.split(unquote(line), ",", -1)


def field(fields: Column, position: int) -> Column:
    """Field at a 0-based position, NULL past the end."""
    return F.get(fields, position)


def trim_control(text: Column) -> Column:
    """Trim characters U+0020 and below from both ends."""
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def valid_int(trimmed: Column) -> Column:
    """Signed whole number that fits an int."""
    return F.coalesce(trimmed.rlike(_WHOLE) & trimmed.try_cast("int").isNotNull(), F.lit(False))


def valid_decimal(trimmed: Column) -> Column:
    return F.coalesce(trimmed.rlike(_DECIMAL), F.lit(False))


def season_year_from_file_name(file_name: Column, league: Column) -> Column:
    """The four digits after ``leagues_<league>_`` in a file name, as an int."""
    start = F.length(league) + F.lit(len("leagues_") + 2)
    return file_name.substr(start, F.lit(4)).try_cast("int")


def season_file_name_ok(file_name: Column, league: Column) -> Column:
    """``leagues_<league>_<4 digits>_...csv`` with the file's own league code."""
    prefix = F.concat(F.lit("leagues_"), league, F.lit("_"))
    rest = file_name.substr(F.length(prefix) + 1, F.length(file_name))
    return file_name.startswith(prefix) & rest.rlike(r"(?s)^[0-9]{4}_.*\.csv$")
