"""Property tests: rendered text follows Python's spelling and parses back to the same value."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pitwall.functions import rendering as R
from pitwall.functions.parsing import parse_nullable_double

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.floats(allow_nan=False, allow_infinity=False, width=64), min_size=1, max_size=50))
def test_doubles_render_like_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(R.double_text("x")).collect()]
    assert got == [repr(v) for v in values]


@SETTINGS
@given(st.lists(st.integers(min_value=-10**15, max_value=10**15), min_size=1, max_size=50))
def test_durations_render_like_python_and_parse_back(spark, micros):
    df = spark.createDataFrame([(m,) for m in micros], "us bigint")
    rows = df.select(
        R.micros_to_seconds_text("us").alias("text"),
        parse_nullable_double(R.micros_to_seconds_text("us")).alias("back"),
        (F.col("us") / F.lit(1e6)).alias("seconds"),
    ).collect()
    assert [r.text for r in rows] == [repr(m / 1e6) for m in micros]
    assert all(r.back == r.seconds or (math.isnan(r.back) and math.isnan(r.seconds)) for r in rows)
