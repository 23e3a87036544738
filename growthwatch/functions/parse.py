"""Tolerant parsing of dates and numbers that arrive as text.

Spaces around the text don't count, and the usual missing markers are missing. Each
function gives NULL both for a missing and for an unreadable cell; ``is_unreadable`` tells
the two apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .text import null_if_marker

# yyyy-MM-dd, optionally with a time of day, which is dropped
DATE = r"\A\d{4}-\d{2}-\d{2}( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?\z"
# decimal point, optional sign and exponent
NUMBER = r"\A[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"

WHOLE = r"\A[+-]?\d+\z"


def _given(c: str) -> Column:
    return null_if_marker(F.trim(F.col(c)))


def parse_date(c: str) -> Column:
    """The day written as yyyy-MM-dd, if it exists."""
    return F.when(_given(c).rlike(DATE), F.substring(_given(c), 1, 10).try_cast("date"))


def parse_number(c: str) -> Column:
    """The finite decimal number written with a point; no comma, unit, NaN or infinity."""
    number = F.when(_given(c).rlike(NUMBER), _given(c).try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def parse_as(c: str, kind: T.DataType) -> Column:
    """The text of ``c`` as ``kind``; strings stay exactly as they are."""
    if isinstance(kind, T.DateType):
        return parse_date(c)
    if isinstance(kind, T.IntegralType):
        return F.when(_given(c).rlike(WHOLE), _given(c).try_cast(kind))
    return parse_number(c) if isinstance(kind, T.DoubleType) else F.col(c)


def is_unreadable(c: str, kind: T.DataType) -> Column:
    """True when the cell holds text that can't be read as ``kind``."""
    return _given(c).isNotNull() & parse_as(c, kind).isNull()
