"""Decoding of register entries into (instant, volume) with the written wall clock.

A register entry reads ``YYYY-MM-DD HH:MM:SS[+HH:MM] => <volume> m3``. The
timestamp is the start of the hour on the meter's clock; the offset, when
present, turns it into an instant (no offset means UTC). Hour, weekday and date
are taken from the clock as written, before the offset. All work is done with
built-in expressions, so decoding stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
"""A decimal number with optional sign and exponent (no inf, nan or suffixes)."""

QUOTED_ENTRY_PATTERN = r'"(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}) => ([\d.]+) m3"'
"""A well-formed quoted entry of the text export; group 1 is the clock, group 2 the volume."""

SEPARATOR = "=>"


WHITESPACE = " \t\n\r\f\v"


def _strip(text: Column) -> Column:
    return F.trim(text, F.lit(WHITESPACE))


def _char(text: Column, at: int) -> Column:
    return F.substring(text, at, 1)


def clock_instant(clock: Column) -> Column:
    """The instant of a clock text ``YYYY-MM-DD HH:MM:SS[+HH:MM]``; null for anything else.

    The fixed shape (length and separator positions) is checked first; the cast
    then parses the digits and rejects impossible dates, times and offsets. A
    clock without offset is UTC.
    """
    n = F.length(clock)
    shape = (
        (_char(clock, 5) == "-")
        & (_char(clock, 8) == "-")
        & (_char(clock, 11) == " ")
        & (_char(clock, 14) == ":")
        & (_char(clock, 17) == ":")
        & ((n == 19) | ((n == 25) & _char(clock, 20).isin("+", "-") & (_char(clock, 23) == ":")))
    )
    with_offset = F.when(n == 19, F.concat(clock, F.lit("+00:00"))).otherwise(clock)
    return F.when(shape & _only_digits_elsewhere(clock, n), with_offset.try_cast("timestamp"))


def _only_digits_elsewhere(clock: Column, n: Column) -> Column:
    """All characters other than the separators are digits."""
    rest = F.translate(clock, "0123456789", "")
    return F.when(n == 19, rest == F.lit("-- ::")).otherwise((rest == F.lit("-- ::+:")) | (rest == F.lit("-- ::-:")))


def wall_fields(clock: Column) -> dict[str, Column]:
    """Hour, weekday (Monday 0) and date of the clock as written, ignoring any offset."""
    date = F.to_date(F.substring(clock, 1, 10), "yyyy-MM-dd")
    return {
        "hour": F.substring(clock, 12, 2).cast("int"),
        "day_of_week": F.weekday(date),
        "date": date,
    }


MAX_DOUBLE = 1.7976931348623157e308


def parse_number(volume_text: Column) -> Column:
    """A finite decimal number, or null (``nan``, ``inf``, ``1d``, ``1.2.3`` and overflow are rejected)."""
    number = F.when(volume_text.rlike(NUMBER_PATTERN), volume_text.try_cast("double"))
    return number


def parse_stages(entries: DataFrame, entry: str = "entry") -> DataFrame:
    """Add the decode of register entry column ``entry`` in stages.

    Adds ``clock`` (trimmed text before the first ``=>``), ``timestamp`` (the
    instant), ``volume_m3`` and ``reason`` (null when the entry decodes, else
    ``no_separator``, ``bad_time`` or ``bad_volume``; a null entry has no
    separator). Each stage is its own projection, so every parse runs once per
    entry: nested conditionals over one big expression would repeat it.
    """
    e = F.col(entry)
    staged = entries.withColumn("__sep", F.coalesce(F.instr(e, SEPARATOR), F.lit(0)))
    sep = F.col("__sep")
    staged = staged.withColumns(
        {
            "clock": F.when(sep > 0, _strip(F.substring(e, F.lit(1), sep - 1))),
            "__vtext": F.when(
                sep > 0,
                _strip(F.replace(F.replace(_strip(F.substring(e, sep + 2, 1 << 30)), F.lit(" m3"), F.lit("")), F.lit('"'), F.lit(""))),
            ),
        }
    )
    staged = staged.withColumns(
        {"timestamp": clock_instant(F.col("clock")), "__number": parse_number(F.col("__vtext"))}
    )
    staged = staged.withColumn(
        "volume_m3", F.when(F.abs(F.col("__number")) <= F.lit(MAX_DOUBLE), F.col("__number"))
    )
    reason = (
        F.when(sep == 0, F.lit("no_separator"))
        .when(F.col("timestamp").isNull(), F.lit("bad_time"))
        .when(F.col("volume_m3").isNull(), F.lit("bad_volume"))
    )
    return staged.withColumn("reason", reason).drop("__sep", "__vtext", "__number")


def quoted_entries(text: Column) -> Column:
    """All well-formed quoted entries of an export text, left to right, as an array of
    ``(clock, volume_text)`` structs; invalid clocks or numbers are kept so positions stay."""
    clocks = F.regexp_extract_all(text, F.lit(QUOTED_ENTRY_PATTERN), 1)
    volumes = F.regexp_extract_all(text, F.lit(QUOTED_ENTRY_PATTERN), 2)
    return F.arrays_zip(clocks.alias("clock"), volumes.alias("volume_text"))


def quoted_instant(clock: Column) -> Column:
    return clock_instant(clock)


def quoted_volume(volume_text: Column) -> Column:
    """Digits and dots as a finite number; null for shapes such as ``1.2.3`` or ``.``, and for too many digits."""
    return F.when(volume_text.rlike(NUMBER_PATTERN), F.nullif(volume_text.try_cast("double"), F.lit(float("inf"))))


EXPORT_DATE_PATTERN = r"^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2}:\d{2})(\.(\d{1,6}))?(Z|[+-]\d{2}(:\d{2})?)$"
"""An export message time: date, ``T`` or blank, time, up to six fraction digits, ``Z`` or an offset."""


def export_message_time(text: Column) -> Column:
    """Parse an export message time into an instant, null for anything malformed or impossible."""
    trimmed = text
    matches = trimmed.rlike(EXPORT_DATE_PATTERN)
    date = F.regexp_extract(trimmed, EXPORT_DATE_PATTERN, 1)
    clock = F.regexp_extract(trimmed, EXPORT_DATE_PATTERN, 2)
    fraction = F.rpad(F.regexp_extract(trimmed, EXPORT_DATE_PATTERN, 4), 6, "0")
    zone = F.regexp_extract(trimmed, EXPORT_DATE_PATTERN, 5)
    offset = (
        F.when(zone == "Z", F.lit("+00:00"))
        .when(F.length(zone) == 3, F.concat(zone, F.lit(":00")))
        .otherwise(zone)
    )
    normal = F.concat(date, F.lit(" "), clock, F.lit("."), fraction, offset)
    return F.when(matches, F.try_to_timestamp(normal, F.lit("yyyy-MM-dd HH:mm:ss.SSSSSSXXX")))
