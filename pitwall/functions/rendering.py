"""Render typed feed values as the text the raw layer stores.

The raw layer keeps every value as text in pandas spelling, so a typed value
and its landed text round-trip through the parsers in ``parsing``:
doubles print as the shortest decimal with at least one decimal place
(``91.234``, ``3.0``), missing numbers as ``nan``, missing flags and strings
as ``None``, missing times as ``NaT``. Everything is a Column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _shortest_scientific(x: Column) -> Column:
    """``x`` in ``d.ddde±XX`` form with the fewest digits that read back as exactly ``x``.

    Seventeen significant digits always read back exactly; fewer are tried
    first, from one digit up, so common values stop after a few tests.
    """
    text = F.format_string("%.16e", x)
    for places in range(15, -1, -1):
        candidate = F.format_string(f"%.{places}e", x)
        text = F.when(candidate.cast("double") == x, candidate).otherwise(text)
    return text


def _python_float_text(x: Column) -> Column:
    """Shortest round-trip decimal in Python's spelling for a finite, non-NULL double.

    Python writes the shortest digits that read back as the same double, in
    plain notation for exponents -4 to 15 and as ``d.ddde±XX`` beyond. The
    digit search runs once per value: its result is bound to a lambda
    variable that the layout below reads many times.
    """
    return F.element_at(F.transform(F.array(_shortest_scientific(x)), _python_layout), 1)


def _python_layout(sci: Column) -> Column:
    """Lay out ``d.ddde±XX`` text the way Python prints a float."""
    sign = F.regexp_extract(sci, r"^(-?)", 1)
    mantissa = F.regexp_extract(sci, r"^-?([0-9.]+)e", 1)
    exp = F.regexp_extract(sci, r"e([-+][0-9]+)$", 1).cast("int")
    stripped = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(stripped == "", F.lit("0")).otherwise(stripped)
    n = F.length(digits)
    # Plain notation, point after exp + 1 digits (zeros added when the digits run out).
    whole = F.rpad(digits, F.greatest(n, exp + 1), "0").substr(F.lit(1), exp + 1)
    fraction = F.when(n > exp + 1, digits.substr(exp + 2, n)).otherwise(F.lit("0"))
    plain_large = F.concat(sign, whole, F.lit("."), fraction)
    plain_small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    # Scientific notation: 1e-05, 1.5e+16, 1e+100.
    lead = F.when(n > 1, F.concat(digits.substr(1, 1), F.lit("."), digits.substr(F.lit(2), n))).otherwise(digits)
    power = F.abs(exp).cast("string")
    exp_text = F.concat(
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exp) < 10, F.concat(F.lit("0"), power)).otherwise(power),
    )
    scientific = F.concat(sign, lead, F.lit("e"), exp_text)
    return (
        F.when((exp >= 0) & (exp < 16), plain_large)
        .when((exp < 0) & (exp >= -4), plain_small)
        .otherwise(scientific)
    )


def double_text(c: Column | str) -> Column:
    """A double as pandas text: NULL and NaN give ``nan``, infinities ``inf``/``-inf``."""
    x = _col(c).cast("double")
    return (
        F.when(x.isNull() | F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(_python_float_text(x))
    )


def micros_to_seconds_text(c: Column | str) -> Column:
    """A microsecond duration as seconds text (``106693000`` gives ``106.693``); NULL gives ``nan``.

    The seconds are exact decimals with at most six places, so the shortest
    text is built from the integer directly: whole seconds, a point, and the
    microseconds with trailing zeros dropped (at least one digit). Durations
    under 100 microseconds follow Python's scientific spelling (``5e-06``).
    """
    us = _col(c).cast("long")
    magnitude = F.abs(us)
    sign = F.when(us < 0, F.lit("-")).otherwise(F.lit(""))
    fraction = F.regexp_replace(F.lpad((magnitude % 1_000_000).cast("string"), 6, "0"), "0+$", "")
    plain = F.concat(
        sign,
        (magnitude / 1_000_000).cast("long").cast("string"),
        F.lit("."),
        F.when(fraction == "", F.lit("0")).otherwise(fraction),
    )
    digits = F.regexp_replace(magnitude.cast("string"), "0+$", "")
    exponent = F.length(magnitude.cast("string")) - 7
    mantissa = F.when(
        F.length(digits) > 1, F.concat(digits.substr(1, 1), F.lit("."), digits.substr(F.lit(2), F.length(digits)))
    ).otherwise(digits)
    tiny = F.concat(sign, mantissa, F.lit("e-"), F.lpad((-exponent).cast("string"), 2, "0"))
    return (
        F.when(us.isNull(), F.lit("nan"))
        .when((magnitude > 0) & (magnitude < 100), tiny)
        .otherwise(plain)
    )


def durations_to_seconds(df, columns):
    """Turn microsecond duration columns into fractional seconds (double); absent columns are ignored."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.col(c) / F.lit(1_000_000.0) for c in present})


def stamp_load(df, at: Column | None = None):
    """Add one ``loaded_at`` shared by every row of a load (the current time by default)."""
    return df.withColumn("loaded_at", at if at is not None else F.current_timestamp())


def flag_text(c: Column | str) -> Column:
    """A boolean as ``True``/``False``, NULL as ``None``."""
    c = _col(c)
    return F.when(c, F.lit("True")).when(~c, F.lit("False")).otherwise(F.lit("None"))


def object_text(c: Column | str) -> Column:
    """Text or a number as its own text, NULL as ``None``."""
    return F.coalesce(_col(c).cast("string"), F.lit("None"))


def utc_wall_time(c: Column | str) -> Column:
    """A timestamp as UTC wall-clock text with microseconds, whatever the session zone."""
    # Counted from the epoch without a zone: local times that a clock change skips would be moved.
    micros = F.unix_micros(_col(c))
    seconds = F.make_dt_interval(secs=F.floor(micros / F.lit(1_000_000)).cast("decimal(18,6)"))
    wall = F.expr("timestamp_ntz'1970-01-01 00:00:00'") + seconds
    fraction = F.lpad(F.pmod(micros, F.lit(1_000_000)).cast("string"), 6, "0")
    return F.concat(wall.cast("string"), F.lit("."), fraction)


def timestamp_text(c: Column | str) -> Column:
    """A lap start time as ``YYYY-MM-DD HH:MM:SS.ffffff`` in UTC, NULL as ``NaT``."""
    return F.coalesce(utc_wall_time(c), F.lit("NaT"))


def load_time_text(c: Column | str) -> Column:
    """A load time as ``YYYY-MM-DD HH:MM:SS.ffffff+00:00``."""
    return F.concat(utc_wall_time(c), F.lit("+00:00"))
