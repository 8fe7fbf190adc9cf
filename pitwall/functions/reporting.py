"""Presentation of reported figures.

Floating-point sums depend on the order in which partitions are combined, so
two runs of the same mean over differently split data can differ in the last
bits. Reports round every double to the microsecond (six decimals) after a
1e-9 nudge that moves millisecond-grid values off rounding ties, which makes
published figures identical across runs, partitionings and engines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCALE = 1e6  # six decimals
TIE_NUDGE = 1e-9


def stable_round(c: Column | str) -> Column:
    """Round a double to six decimals after a small nudge; NaN and NULL pass through.

    Plain floating-point arithmetic (scale, round to integer, unscale) keeps
    this inside generated code; decimal rounding would box every value.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.rint((c + F.lit(TIE_NUDGE)) * F.lit(REPORT_SCALE)) / F.lit(REPORT_SCALE)


def round_reported(df: DataFrame) -> DataFrame:
    """Apply ``stable_round`` to every top-level double column, keeping names and order."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    if not doubles:
        return df
    return df.withColumns({c: stable_round(c) for c in doubles})


def stable_round_sql(expr: str) -> str:
    """The same rounding written as SQL text, for equivalent SQL queries."""
    scale = f"{REPORT_SCALE:.0e}"  # a DOUBLE literal in SQL
    return f"(round((({expr}) + {TIE_NUDGE}) * {scale}) / {scale})"


def reported_sql(query: str, doubles: list[str] | tuple[str, ...]) -> str:
    """Wrap an equivalent SQL query so its double columns are rounded like a report."""
    if not doubles:
        return query
    replace = ", ".join(f"{stable_round_sql(c)} AS {c}" for c in doubles)
    return f"SELECT * REPLACE ({replace}) FROM ({query}) AS reported"
