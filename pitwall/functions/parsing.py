"""Column parsers that turn landed text into typed values.

Landed text follows pandas spelling: ``nan`` for a missing number, ``NaT`` for
a missing time, ``None`` for a missing object, ``True``/``False`` for flags.
Every parser is a plain Column expression, so staging stays one projection
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_nullable_double(c: Column | str) -> Column:
    """Text to double with NaN (``nan`` or ``NaN``) turned into NULL.

    Other text that is not a number is an error under ANSI mode, as a strict
    parse should be; quarantine such rows first (see ``raw_parse_quarantine``).
    """
    return F.nanvl(_col(c).cast("double"), F.lit(None).cast("double"))


def parse_double_keep_nan(c: Column | str) -> Column:
    """Text to double, keeping ``nan`` as NaN (used for session time)."""
    return _col(c).cast("double")


def parse_nullable_int(c: Column | str) -> Column:
    """``nan`` to NULL, otherwise the number truncated toward zero (``'3.7'`` is 3)."""
    return F.nullif(_col(c), F.lit("nan")).cast("double").cast("int")


def null_sentinels(c: Column | str, tokens: tuple[str, ...]) -> Column:
    """The text itself, or NULL when it is one of the missing-value tokens."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def parse_flag(c: Column | str) -> Column:
    """``True`` is true, ``False`` is false, anything else is NULL."""
    c = _col(c)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def parse_utc_wall_time(c: Column | str, missing: str = "NaT") -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` read as UTC; the missing token or bad text gives NULL."""
    c = _col(c)
    return F.when(c != missing, F.concat(c, F.lit("Z")).try_cast("timestamp"))


def parse_instant(c: Column | str) -> Column:
    """Text with its zone offset to a timestamp; bad text is an error (strict)."""
    return _col(c).cast("timestamp")


def is_decimal_text(c: Column | str) -> Column:
    """True when the text is a plain decimal number such as ``91.234``, ``-3`` or ``1e-3``."""
    return _col(c).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")


def is_integer_text(c: Column | str) -> Column:
    """True when the text is an integer such as ``2025``."""
    return _col(c).rlike(r"^[+-]?[0-9]+$")
