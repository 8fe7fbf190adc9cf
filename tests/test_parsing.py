"""Text parsers and renderers on made-up cell values."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from pitwall.functions import rendering as R
from pitwall.functions.flags import green_flag
from pitwall.functions.parsing import (
    null_sentinels,
    parse_double_keep_nan,
    parse_flag,
    parse_nullable_double,
    parse_nullable_int,
    parse_utc_wall_time,
)


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {kind}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_nullable_double(spark):
    assert _one(spark, parse_nullable_double, ["91.234", "nan", "NaN"]) == [91.234, None, None]


def test_nullable_double_rejects_missing_object_text(spark):
    if spark.conf.get("spark.sql.ansi.enabled") != "true":
        pytest.skip("strict casts need ANSI mode")
    with pytest.raises(PySparkException):
        _one(spark, parse_nullable_double, ["None"])


def test_nullable_int_truncates(spark):
    assert _one(spark, parse_nullable_int, ["3.0", "3.7", "nan", "-2.5"]) == [3, 3, None, -2]


def test_sentinels(spark):
    compound = lambda c: null_sentinels(c, ("nan", "None"))
    reason = lambda c: null_sentinels(c, ("nan", ""))
    assert _one(spark, compound, ["nan", "None", "", "SOFT"]) == [None, None, "", "SOFT"]
    assert _one(spark, reason, ["nan", "", "None"]) == [None, None, "None"]


def test_flags(spark):
    assert _one(spark, parse_flag, ["True", "False", "None", "nan", "1.0", "true"]) == [
        True, False, None, None, None, None]


def test_lap_start_and_session_time(spark):
    got = _one(spark, parse_utc_wall_time, ["2025-08-23 12:10:00.123000", "NaT"])
    assert got[1] is None
    assert got[0].replace(tzinfo=None) == datetime(2025, 8, 23, 12, 10, 0, 123000)
    kept = _one(spark, parse_double_keep_nan, ["nan", "3600.5"])
    assert math.isnan(kept[0]) and kept[1] == 3600.5


def test_green_flag(spark):
    assert _one(spark, green_flag, ["1", "nan", "", "12", "671", "41", None]) == [
        True, True, True, False, False, False, None]


def test_double_text_follows_pandas_spelling(spark):
    values = [3.0, 91.234, 106.693, 0.0, None, float("nan"), 12345678.9, 0.0005, 1e-05, 1.5e16, -2.25]
    want = [str(v) if v is not None and not math.isnan(v) else "nan" for v in values]
    assert _one(spark, R.double_text, values, "double") == want


def test_micros_and_flags_text(spark):
    assert _one(spark, R.micros_to_seconds_text, [106693000, None, 3000000], "bigint") == ["106.693", "nan", "3.0"]
    assert _one(spark, R.flag_text, [True, False, None], "boolean") == ["True", "False", "None"]


def test_time_text(spark):
    at = datetime(2025, 8, 23, 12, 11, 46, 693000, tzinfo=timezone.utc)
    df = spark.createDataFrame([(at,), (None,)], "t timestamp")
    got = [r[0] for r in df.select(R.timestamp_text("t")).collect()]
    assert got == ["2025-08-23 12:11:46.693000", "NaT"]
    assert df.limit(1).select(R.load_time_text("t")).first()[0] == "2025-08-23 12:11:46.693000+00:00"


def test_duration_text_matches_python_for_odd_magnitudes(spark):
    micros = [0, 1, 5, 12, 99, 100, 1000, 106693000, 3000000, -2500000, 123456789012345, None]
    want = ["nan" if m is None else repr(m / 1e6) for m in micros]
    assert _one(spark, R.micros_to_seconds_text, micros, "bigint") == want


def test_durations_to_seconds_and_load_stamp(spark):
    df = spark.createDataFrame([(106693000, 5)], "LapTime bigint, other int")
    out = R.stamp_load(R.durations_to_seconds(df, ["LapTime", "PitInTime"]), F.lit(datetime(2026, 1, 1)))
    row = out.first()
    assert row.LapTime == 106.693 and row.other == 5 and row.loaded_at == datetime(2026, 1, 1)


def test_union_frames_fills_missing_columns(spark):
    from pitwall.sources.tables import union_frames

    a = spark.createDataFrame([(1, "x")], "round_number int, Driver string")
    b = spark.createDataFrame([(2,)], "round_number int")
    rows = sorted(union_frames([a, b, a]).collect())
    assert [tuple(r) for r in rows] == [(1, "x"), (1, "x"), (2, None)]


def test_column_checks(spark):
    from pitwall.operators.quality import check_accepted, check_not_null

    df = spark.createDataFrame([("SOFT", 1), ("UNKNOWN", None), (None, 2), ("UNKNOWN", 3)], "c string, n int")
    assert check_not_null(df, ["c", "n"]).count() == 2
    assert [tuple(r) for r in check_accepted(df, "c", ("SOFT",)).collect()] == [("UNKNOWN", 2)]
    assert check_accepted(df, "c", ("SOFT",), where=F.col("n") > 2).first().rows == 1
