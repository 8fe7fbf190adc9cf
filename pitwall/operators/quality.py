"""Data-quality checks over the built tables.

The 40 rules are data (``RULES``). ``quality_report`` evaluates them with one
aggregation pass per table for the column rules and one grouped count per
table for uniqueness, and reports a failure count per rule. Checks report and
never block: a run writes its tables first and checks them afterwards.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.operators.staging import STAGED_CTE
from pitwall.schemas import ACCEPTED_COMPOUNDS, ACCEPTED_SESSION_TYPES, ACCEPTED_YEARS, LAP, RACE


@dataclass(frozen=True)
class Rule:
    table: str
    rule: str  # 'unique', 'not_null' or 'accepted'
    columns: tuple[str, ...]
    accepted: tuple = ()

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


CAR_KEY = RACE + ("driver",)
STINT_KEY = RACE + ("driver", "stint")

# The project's declared checks, per built table.
RULES: tuple[Rule, ...] = (
    Rule("staged", "unique", LAP),
    *[Rule("staged", "not_null", (c,)) for c in
      ("year", "round_number", "driver", "lap_number", "track_status", "event_name", "session_type")],
    Rule("staged", "accepted", ("year",), ACCEPTED_YEARS),
    Rule("staged", "accepted", ("tyre_compound",), ACCEPTED_COMPOUNDS),
    Rule("staged", "accepted", ("session_type",), ACCEPTED_SESSION_TYPES),
    Rule("enriched", "unique", LAP),
    *[Rule("enriched", "not_null", (c,)) for c in
      ("year", "round_number", "driver", "lap_number", "is_green_flag_lap", "is_pit_lap", "is_outlap",
       "stint_lap_number")],
    Rule("pace", "unique", CAR_KEY),
    *[Rule("pace", "not_null", (c,)) for c in
      ("year", "round_number", "driver", "team", "total_green_flag_laps", "event_name")],
    Rule("stints", "unique", STINT_KEY),
    *[Rule("stints", "not_null", (c,)) for c in
      ("year", "round_number", "driver", "stint", "team", "tyre_compound", "stint_start_lap",
       "stint_end_lap", "stint_lap_count", "event_name")],
    Rule("stints", "accepted", ("tyre_compound",), ACCEPTED_COMPOUNDS),
    Rule("summary", "unique", CAR_KEY),
)


def duplicate_keys(df: DataFrame, keys) -> DataFrame:
    """Key values occurring in more than one row (NULL parts compare equal), with their count."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, columns) -> DataFrame:
    """Rows with a NULL in any of the required columns."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def check_accepted(df: DataFrame, column: str, values, where=None) -> DataFrame:
    """Non-NULL values outside the accepted list, with their row counts; ``where`` limits the rows checked."""
    rows = df.where(where) if where is not None else df
    c = F.col(column)
    return (
        rows.where(c.isNotNull() & ~c.cast("string").isin(*[str(v) for v in values]))
        .groupBy(c.cast("string").alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def _failure_condition(rule: Rule):
    c = F.col(rule.columns[0])
    if rule.rule == "not_null":
        return c.isNull()
    values = [str(v) for v in rule.accepted]
    return c.isNotNull() & ~c.cast("string").isin(*values)


def _report_row(rule: Rule, failures) -> DataFrame:
    return F.struct(
        F.lit(rule.table).alias("table_name"),
        F.lit(rule.rule).alias("rule"),
        F.lit(rule.column_name).alias("column_name"),
        failures.cast("bigint").alias("failures"),
    )


def check_table(name: str, df: DataFrame, rules=RULES) -> DataFrame:
    """Failure counts for one table's rules: one pass for column rules, one count per unique key."""
    mine = [r for r in rules if r.table == name]
    column_rules = [r for r in mine if r.rule != "unique"]
    parts = []
    if column_rules:
        counts = df.agg(*[F.count_if(_failure_condition(r)).alias(f"r{i}") for i, r in enumerate(column_rules)])
        parts.append(
            counts.select(
                F.explode(F.array(*[_report_row(r, F.col(f"r{i}")) for i, r in enumerate(column_rules)])).alias("x")
            ).select("x.*")
        )
    for r in (r for r in mine if r.rule == "unique"):
        dup = duplicate_keys(df, r.columns).agg(F.count(F.lit(1)).alias("n"))
        parts.append(dup.select(_report_row(r, F.col("n")).alias("x")).select("x.*"))
    return reduce(DataFrame.unionByName, parts)


def quality_report(tables: dict[str, DataFrame], rules=RULES) -> DataFrame:
    """One row per rule with its failure count, over the named built tables."""
    names = []
    for r in rules:
        if r.table not in names:
            names.append(r.table)
    return reduce(DataFrame.unionByName, [check_table(n, tables[n], rules) for n in names])


def unique_key_violations(staged: DataFrame) -> DataFrame:
    """Lap keys of the staged table occurring more than once, with their row count."""
    return duplicate_keys(staged, LAP)


NOT_NULL_STAGED = ("year", "round_number", "driver", "lap_number", "track_status", "event_name", "session_type")


def not_null_violations(staged: DataFrame) -> DataFrame:
    """NULL counts for each required staged column, zero counts included."""
    counts = staged.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL_STAGED])
    return counts.unpivot([], list(NOT_NULL_STAGED), "column_name", "nulls")


ACCEPTED_STAGED = {
    "tyre_compound": ACCEPTED_COMPOUNDS,
    "year": ACCEPTED_YEARS,
    "session_type": ACCEPTED_SESSION_TYPES,
}


def accepted_value_violations(staged: DataFrame) -> DataFrame:
    """Staged values outside their accepted lists, per column and value, with row counts.

    Every column is checked in the same pass: each row contributes at most one
    entry per failing column, and the entries are counted in one aggregation.
    """
    entries = F.array(*[
        F.when(
            F.col(c).isNotNull() & ~F.col(c).cast("string").isin(*[str(v) for v in values]),
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")),
        )
        for c, values in ACCEPTED_STAGED.items()
    ])
    return (
        staged.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy("e.column_name", "e.value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ---------------------------------------------------------------------------
# Equivalent SQL (DuckDB, over a view named raw_laps).

UNIQUE_KEY_VIOLATIONS_SQL = f"""WITH {STAGED_CTE}
SELECT series, year, round_number, driver, lap_number, count(*) AS occurrences
FROM staged GROUP BY series, year, round_number, driver, lap_number
HAVING count(*) > 1"""

NOT_NULL_VIOLATIONS_SQL = f"""WITH {STAGED_CTE}
SELECT column_name, nulls FROM (
  {" UNION ALL ".join(
      f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls FROM staged"
      for c in NOT_NULL_STAGED)}
)"""

ACCEPTED_VALUE_VIOLATIONS_SQL = f"""WITH {STAGED_CTE}
SELECT 'tyre_compound' AS column_name, tyre_compound AS value, count(*) AS rows FROM staged
WHERE tyre_compound IS NOT NULL AND tyre_compound NOT IN ({", ".join(f"'{v}'" for v in ACCEPTED_COMPOUNDS)})
GROUP BY tyre_compound
UNION ALL
SELECT 'year', CAST(year AS VARCHAR), count(*) FROM staged
WHERE year IS NOT NULL AND year NOT IN ({", ".join(str(v) for v in ACCEPTED_YEARS)})
GROUP BY year
UNION ALL
SELECT 'session_type', session_type, count(*) FROM staged
WHERE session_type IS NOT NULL AND session_type NOT IN ({", ".join(f"'{v}'" for v in ACCEPTED_SESSION_TYPES)})
GROUP BY session_type"""
