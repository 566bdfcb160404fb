"""Column expressions: date rules, log-gamma and the purchase and spend models."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from buyerlens.functions import bgnbd
from buyerlens.functions.dates import parse_date_text, parse_event_time, utc_day
from buyerlens.functions.special import with_lgamma

PUBLISHED = (0.243, 4.414, 0.793, 2.426)


def test_date_rule(spark):
    cases = [
        ("2024-03-01", dt.date(2024, 3, 1)),
        ("  2024-03-01T10:00:00 ", dt.date(2024, 3, 1)),
        ("2024-03-01 10:00", dt.date(2024, 3, 1)),
        ("\t2024-03-01\n", dt.date(2024, 3, 1)),
        ("2024-03-01x", None),
        ("2024-02-30", None),
        ("2023-02-29", None),
        ("2024-02-29", dt.date(2024, 2, 29)),
        ("01/03/2024", None),
        ("unknown", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame(cases, "s string, want date")
    got = df.select("want", parse_date_text("s").alias("got")).collect()
    assert [r.got for r in got] == [r.want for r in got]


def test_event_time_rule(spark):
    utc = dt.timezone.utc
    cases = [
        ("2024-03-01T10:20:30", dt.datetime(2024, 3, 1, 10, 20, 30, tzinfo=utc)),
        ("2024-03-01 10:20:30", dt.datetime(2024, 3, 1, 10, 20, 30, tzinfo=utc)),
        ("2024-03-01T10:20:30.250+00:00", dt.datetime(2024, 3, 1, 10, 20, 30, 250000, tzinfo=utc)),
        ("2024-03-01T10:20:30Z", dt.datetime(2024, 3, 1, 10, 20, 30, tzinfo=utc)),
        ("2024-03-01", dt.datetime(2024, 3, 1, tzinfo=utc)),
        ("2024-03-01T25:00:00", None),
        ("01/03/2024 10:20", None),
        ("unknown", None),
        (None, None),
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "s string")
    got = df.select(F.unix_micros(parse_event_time("s")).alias("us")).collect()
    for (text, want), row in zip(cases, got):
        expected = None if want is None else int(want.timestamp() * 1_000_000)
        assert row.us == expected, text


def test_utc_day_ignores_session_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 23, 30),)], "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        a = df.select(utc_day("t")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        b = df.select(utc_day("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert a == b


def test_lgamma_matches_python(spark):
    values = [1e-6, 0.01, 0.5, 1.0, 1.5, 2.0, 3.3, 9.99, 10.0, 57.2, 1234.5, 1e6]
    df = spark.createDataFrame([(v,) for v in values], "z double")
    got = with_lgamma(df, {"lg": F.col("z")}).collect()
    for row in got:
        assert math.isclose(row.lg, math.lgamma(row.z), rel_tol=1e-12, abs_tol=1e-11), row.z


def _bgnbd_rows(spark, rows):
    df = spark.createDataFrame(rows, "x long, tx double, T double")
    return bgnbd.with_param_columns(df, bgnbd.BGNBD_PARAM_NAMES, PUBLISHED)


def test_bgnbd_log_likelihood_known_values(spark):
    got = bgnbd.bgnbd_log_likelihood_frame(_bgnbd_rows(spark, [(2, 30.43, 38.86), (0, 0.0, 38.86)])).collect()
    assert got[0].ll == pytest.approx(-9.458606, abs=1e-6)
    assert got[1].ll == pytest.approx(-0.554713, abs=1e-6)


def test_bgnbd_forecast_known_values_and_laws(spark):
    df = spark.createDataFrame([(2, 30.43, 38.86), (0, 0.0, 38.86), (5000, 38.80, 38.86)], "x long, tx double, T double")
    x, tx, T = F.col("x"), F.col("tx"), F.col("T")
    rows = df.select(
        bgnbd.p_alive(x, tx, T, PUBLISHED).alias("pa"),
        bgnbd.expected_purchases(x, tx, T, PUBLISHED, 39).alias("e39"),
        bgnbd.expected_purchases(x, tx, T, PUBLISHED, 0).alias("e0"),
        bgnbd.expected_purchases(x, tx, T, PUBLISHED, 10).alias("e10"),
        bgnbd.expected_purchases(x, tx, T, PUBLISHED, 400).alias("e400"),
    ).collect()
    assert rows[0].pa == pytest.approx(0.726579, abs=1e-6)
    assert rows[1].pa == 1.0
    assert rows[0].e39 == pytest.approx(1.226028, abs=1e-6)
    assert rows[1].e39 == pytest.approx(0.195098, abs=1e-6)
    assert rows[2].e39 == pytest.approx(2953.809036, rel=1e-6)
    for r in rows:
        assert r.e0 == 0.0
        assert 0.0 <= r.e10 <= r.e39 <= r.e400
        assert math.isfinite(r.e400)


def test_expected_spend_between_mean_and_prior(spark):
    df = spark.createDataFrame([(1, 5.0), (3, 40.0), (50, 12.5), (2, 100.0)], "frequency long, monetary_value double")
    p, q, v = 2.0, 3.0, 20.0
    rows = df.select("monetary_value", bgnbd.expected_spend(F.col("frequency"), F.col("monetary_value"), (p, q, v)).alias("e")).collect()
    prior = p * v / (q - 1)
    for r in rows:
        lo, hi = sorted([r.monetary_value, prior])
        assert lo - 1e-9 <= r.e <= hi + 1e-9
    with pytest.raises(ValueError):
        bgnbd.expected_spend(F.col("frequency"), F.col("monetary_value"), (2.0, 1.0, 20.0))


@pytest.mark.parametrize("params", [(0.243, 4.414, 0.793, 2.426), (0.307004, 4.58258, 5.7764e-6, 3.04245e-3), (1.3, 20.0, 1.9, 0.4), (0.5, 9.0, 1.5, 2.0)])
def test_long_horizons_equal_the_plain_series(spark, params):
    r, alpha, a, b = params
    rows = [(x, 0.9 * age if x else 0.0, float(age)) for x in (0, 1, 2, 7, 30, 400) for age in (0, 30, 700)]
    df = spark.createDataFrame(rows, "x long, tx double, age double")
    for horizon in (90.0, 1_000.0, 36_500.0):
        found = df.select("x", "tx", "age", bgnbd.p_alive(F.col("x"), F.col("tx"), F.col("age"), params).alias("alive"), bgnbd.expected_purchases(F.col("x"), F.col("tx"), F.col("age"), params, horizon).alias("e"))
        for row in found.collect():
            z, c = horizon / (alpha + row.age + horizon), a + b + row.x - 1
            term = total = 1.0
            k = 0
            while abs(term) > 1e-17 * abs(total) or k < 50:
                term *= z * (a + b - 1 - r + k) * (a - 1 + k) / ((c + k) * (k + 1))
                total, k = total + term, k + 1
            plain = row.alive * c / (a - 1) * (1 - (1 - z) ** (a - 1) * total)
            assert row.e == pytest.approx(plain, rel=1e-7, abs=1e-9), (row.x, row.age, horizon)
