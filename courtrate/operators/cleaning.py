"""Cleaning raw season lines into staged lines, and parsing staged lines.

Staged line: ``<year>,<cleaned line>`` where cleaning drops blank and header
lines, removes ``*`` markers and fills empty interior fields with ``0``.
Parsing applies the fixed positional schema; a line is accepted only when every
numeric field is valid, and every other line goes to a rejects table with the
reason and the first failing field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtrate.functions.text import (
    clean_line,
    field,
    is_kept,
    record_pattern,
    split_fields,
    trim_control,
    unquote,
    valid_decimal,
    valid_int,
)
from courtrate.schema import (
    DOUBLE_FIELDS,
    DOUBLE_FIRST_POSITION,
    INT_FIELDS,
    PARSED_COLUMNS,
    STAGED_FIELD_COUNT,
    STRING_FIELDS,
)

NUMERIC_POSITIONS = tuple(INT_FIELDS) + tuple(
    (name, DOUBLE_FIRST_POSITION + i) for i, name in enumerate(DOUBLE_FIELDS)
)
_INT_NAMES = {name for name, _ in INT_FIELDS}
_INT_POSITIONS = [p for _, p in INT_FIELDS]
_RECORD = record_pattern(
    text_positions=[0, 1] + [p for _, p in STRING_FIELDS],
    int_positions=_INT_POSITIONS,
    decimal_positions=[p for n, p in NUMERIC_POSITIONS if n not in _INT_NAMES],
)


def stage_lines(current: DataFrame, *also: str) -> DataFrame:
    """Clean current lines into staged lines: ``line_id, league, year, line``, then the columns ``also`` asked for.

    Narrow transformations only, so this fuses with the scan into one stage.
    """
    kept = current.filter(is_kept(F.col("line")))
    return kept.select(
        "line_id",
        "league",
        "year",
        F.concat(F.col("year").cast("string"), F.lit(","), clean_line(F.col("line"))).alias("line"),
        *also,
    )


def _valid(name: str, trimmed: Column) -> Column:
    return valid_int(trimmed) if name in _INT_NAMES else valid_decimal(trimmed)


def _first_failure() -> Column:
    """Name of the first numeric field, in reporting order, that is not valid."""
    checks = []
    for name, pos in NUMERIC_POSITIONS:
        trimmed = trim_control(field(F.col("_f"), pos))
        checks.append(F.when(~_valid(name, trimmed), F.lit(name)))
    return F.coalesce(*checks)


def _failing_value() -> Column:
    """Raw text (before trimming) of the field named in ``_bad``."""
    branches = None
    for name, pos in NUMERIC_POSITIONS:
        cond = F.col("_bad") == F.lit(name)
        value = field(F.col("_f"), pos)
        branches = F.when(cond, value) if branches is None else branches.when(cond, value)
    return branches


def _valid_record() -> Column:
    """The whole-line check: field layout by one regex, then the int range of the int fields.

    Only numbers of ten digits or more can leave the range, so few lines are split for it.
    """
    line = unquote(F.col("line"))
    fits = F.lit(True)
    for pos in _INT_POSITIONS:
        fits = fits & field(F.col("_f"), pos).try_cast("int").isNotNull()
    return line.rlike(_RECORD) & (~line.rlike("[0-9]{10}") | fits)


def _judge(staged: DataFrame) -> DataFrame:
    """Split fields and flag valid lines (``_ok``)."""
    f = staged.withColumn("_f", split_fields(F.col("line")))
    return f.withColumn("_ok", F.coalesce(_valid_record(), F.lit(False)))


def _typed(f: DataFrame) -> DataFrame:
    """Typed columns of valid lines; casts trim characters U+0020 and below themselves."""
    cols = [F.col("line_id"), F.col("league"), F.col("year")]
    positions = dict(STRING_FIELDS)
    positions.update(dict(NUMERIC_POSITIONS))
    for name in PARSED_COLUMNS[3:]:
        raw = field(F.col("_f"), positions[name])
        if name in dict(STRING_FIELDS):
            cols.append(raw.alias(name))
        elif name in _INT_NAMES:
            cols.append(raw.cast("int").alias(name))
        else:
            cols.append(raw.cast("double").alias(name))
    return f.select(*cols)


def parse_lines(staged: DataFrame) -> DataFrame:
    """Typed player-season rows of the staged lines whose every field is valid."""
    return _typed(_judge(staged).filter(F.col("_ok")))


def reject_lines(staged: DataFrame) -> DataFrame:
    """Staged lines that ``parse_lines`` does not accept, with the reason.

    ``reason`` is ``too_few_fields`` (fewer than 31 fields) or ``bad_number``;
    for ``bad_number``, ``field`` names the first failing numeric field and
    ``value`` holds its text before trimming.
    """
    j = _judge(staged).filter(~F.col("_ok"))
    j = j.withColumn("_n", F.size("_f")).withColumn(
        "_bad",
        F.when(F.col("_n") < STAGED_FIELD_COUNT, F.lit("too_few_fields")).otherwise(_first_failure()),
    )
    too_few = F.col("_bad") == F.lit("too_few_fields")
    return j.select(
        "line_id",
        "league",
        "year",
        "line",
        F.when(too_few, F.lit("too_few_fields")).otherwise(F.lit("bad_number")).alias("reason"),
        F.when(~too_few, F.col("_bad")).alias("field"),
        F.col("_n").cast("int").alias("n_fields"),
        F.when(~too_few, _failing_value()).alias("value"),
    )


def accepted_flag(staged: DataFrame) -> DataFrame:
    """Staged lines with a boolean ``accepted`` column, for counting both outcomes in one pass."""
    return _judge(staged).select(*[c for c in staged.columns], F.col("_ok").alias("accepted"))
