"""Time parsing that is exact about its input and independent of the session time zone.

Every parser appends an explicit ``+0000`` offset before parsing, so a string is read as
UTC whatever ``spark.sql.session.timeZone`` says, and calendar fields are derived from
epoch seconds rather than from zone-dependent functions such as ``hour`` or ``dayofweek``.
Text that does not match the pattern exactly (missing seconds, padding, a ``T``,
impossible dates such as ``0000-00-00``) parses to NULL instead of failing the query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PATTERN = "yyyy-MM-dd HH:mm:ss"
MILLIS_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS"
_SECONDS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
_MILLIS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}$"


def _parse_utc(text: Column, pattern: str, shape: str) -> Column:
    parsed = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))
    return F.when(text.rlike(shape), parsed)


def parse_seconds_utc(text: Column) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss`` text read in UTC, else NULL."""
    return _parse_utc(text, SECONDS_PATTERN, _SECONDS_SHAPE)


def parse_millis_utc(text: Column) -> Column:
    """Timestamp of ``yyyy-MM-dd HH:mm:ss.SSS`` text read in UTC, else NULL."""
    return _parse_utc(text, MILLIS_PATTERN, _MILLIS_SHAPE)


def commit_millis(instant: Column) -> Column:
    """Epoch milliseconds (bigint) of a 17-digit commit instant in UTC, else NULL."""
    text = F.regexp_replace(instant, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)(\d{3})$", "$1-$2-$3 $4:$5:$6.$7")
    return F.unix_millis(parse_millis_utc(text))


def epoch_seconds(text: Column) -> Column:
    """Epoch seconds (bigint) of ``yyyy-MM-dd HH:mm:ss`` text in UTC, else NULL."""
    return F.unix_seconds(parse_seconds_utc(text))


def epoch_hour(seconds: Column) -> Column:
    """Hour of day 0-23 in UTC of an epoch-seconds value."""
    return F.floor(F.pmod(seconds, F.lit(86400)) / 3600).cast("int")


def epoch_weekday(seconds: Column) -> Column:
    """Day of week 1 (Sunday) .. 7 (Saturday) in UTC of an epoch-seconds value.

    Day 0 of the epoch, 1970-01-01, was a Thursday (number 5).
    """
    return (F.pmod(F.floor(seconds / 86400) + F.lit(4), F.lit(7)) + F.lit(1)).cast("int")


def day_prefix(text: Column) -> Column:
    """The first 10 characters of a date-time text, i.e. its ``yyyy-MM-dd`` day."""
    return F.substring(text, 1, 10)


def partition_path(*parts: Column) -> Column:
    """Date parts joined with ``-``, unpadded; NULL parts are skipped, all NULL gives ''."""
    return F.concat_ws("-", *[p.cast("string") for p in parts])


# An instant is 17 digits yyyyMMddHHmmssSSS, or the same time written yyyy-MM-dd HH:mm:ss.SSS.
_INSTANT_DIGITS = r"\d{17}"
_INSTANT_TEXT = r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d{3}"


def instant_digits(text: str) -> str:
    """Normalise an instant given as 17 digits or as ``yyyy-MM-dd HH:mm:ss.SSS`` to 17 digits.

    Raises ``ValueError`` for any other text, so that a bad instant never reaches a read.
    """
    import datetime
    import re

    if not isinstance(text, str):
        raise ValueError(f"instant must be text, got {type(text).__name__}")
    if re.fullmatch(_INSTANT_DIGITS, text):
        digits = text
    elif re.fullmatch(_INSTANT_TEXT, text):
        digits = re.sub(r"[^0-9]", "", text)
    else:
        raise ValueError(f"not an instant (yyyyMMddHHmmssSSS or yyyy-MM-dd HH:mm:ss.SSS): {text!r}")
    try:
        datetime.datetime.strptime(digits[:14], "%Y%m%d%H%M%S")
    except ValueError as exc:
        raise ValueError(f"not a real time: {text!r}") from exc
    return digits
