import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from candela.operators import indicators as ind
from helpers import NOW, closes_df, prices_df


def linear_bars(spark, n):
    rows = []
    for i in range(n):
        o = 150 + 0.5 * i
        rows.append(("AAPL", NOW + dt.timedelta(minutes=i), o, o + 1, o - 0.5, o + 0.5, 1_000_000 + 100_000 * i))
    return prices_df(spark, rows)


def counts(df):
    return {(r["indicator_type"], r["period"]): r["count"]
            for r in df.groupBy("indicator_type", "period").count().collect()}


@pytest.mark.parametrize("n", [1, 2, 13, 14, 19])
def test_short_sessions_give_nothing(spark, n):
    assert ind.compute_indicators(linear_bars(spark, n)).count() == 0


def test_sixty_linear_bars(spark):
    c = counts(ind.compute_indicators(linear_bars(spark, 60)))
    assert c == {("ema", 9): 60, ("ema", 21): 60, ("ema", 50): 60, ("rsi", 14): 47}


@pytest.mark.parametrize("n,expected", [
    (20, {("ema", 9): 20, ("rsi", 14): 7}),
    (21, {("ema", 9): 21, ("ema", 21): 21, ("rsi", 14): 8}),
    (49, {("ema", 9): 49, ("ema", 21): 49, ("rsi", 14): 36}),
    (50, {("ema", 9): 50, ("ema", 21): 50, ("ema", 50): 50, ("rsi", 14): 37}),
])
def test_length_gates(spark, n, expected):
    df = closes_df(spark, [150 + i for i in range(n)])
    out = ind.compute_indicators(df)
    assert counts(out) == expected
    assert {r["value"] for r in out.filter("indicator_type = 'rsi'").collect()} == {100.0}


def test_zigzag_rsi(spark):
    closes = [100, 102, 101, 103, 105, 104, 106, 108, 107, 109, 111, 110, 112, 114, 113, 115]
    rows = ind.rsi(closes_df(spark, closes)).orderBy("ts").collect()
    assert [round(r["rsi"], 4) for r in rows] == [81.8182, 78.2609, 78.2609]


def test_ramp_ema_golden_values(spark):
    df = closes_df(spark, [150 + 0.5 * i for i in range(50)])
    got = {(r["span"], r["ts"]): r["ema"] for r in ind.ema(df).collect()}
    expected = {
        9: {0: 150.0, 1: 150.2778, 19: 157.6166, 49: 172.5004},
        21: {0: 150.0, 1: 150.2619, 19: 156.2460, 49: 169.7148},
        50: {0: 150.0, 1: 150.2550, 19: 155.4081, 49: 166.1617},
    }
    for span, points in expected.items():
        for i, value in points.items():
            ts = (NOW + dt.timedelta(minutes=i)).replace(tzinfo=None)
            assert round(got[(span, ts)], 4) == pytest.approx(value, abs=1e-9)
    c = counts(ind.compute_indicators(df))
    assert sum(v for (t, _), v in c.items() if t == "ema") == 150 and c[("rsi", 14)] == 37


def test_rise_and_fall(spark):
    rise = ind.compute_indicators(closes_df(spark, [150 + i for i in range(50)]))
    fall = ind.compute_indicators(closes_df(spark, [200 - i for i in range(50)]))
    assert {r["value"] for r in rise.filter("indicator_type = 'rsi'").collect()} == {100.0}
    assert {r["value"] for r in fall.filter("indicator_type = 'rsi'").collect()} == {0.0}


def test_flat_session(spark):
    out = ind.compute_indicators(closes_df(spark, [100] * 20))
    assert counts(out) == {("ema", 9): 20}
    assert {r["value"] for r in out.collect()} == {100.0}


def test_constant_close_law(spark):
    rows = ind.ema(closes_df(spark, [123.45] * 300), spans=(2, 9, 50)).collect()
    assert all(r["ema"] == pytest.approx(123.45, rel=1e-12) for r in rows)


def _random_walk(n, seed, start=100.0):
    rnd = random.Random(seed)
    out, x = [], start
    for _ in range(n):
        x = max(0.01, x + rnd.choice([-1, 1]) * rnd.random())
        out.append(round(x, 2))
    return out


def test_session_ema_matches_pandas_for_short_spans(spark):
    # 1,440 one-minute bars in one UTC day: span 2 needs several rebased epochs.
    start = NOW.replace(hour=0, minute=0)
    closes = _random_walk(1440, 7)
    df = closes_df(spark, closes, start=start)
    got = ind.ema(df, spans=(2, 3, 9)).toPandas().sort_values(["span", "ts"])
    for span in (2, 3, 9):
        ours = got[got["span"] == span]["ema"].to_numpy()
        theirs = pd.Series(closes).ewm(span=span).mean().to_numpy()
        assert max(abs(a - b) for a, b in zip(ours, theirs)) < 1e-9


def test_sessions_restart_and_input_order_does_not_matter(spark):
    day1 = _random_walk(30, 1)
    day2 = _random_walk(25, 2)
    rows = [("X", NOW + dt.timedelta(minutes=i), c, c, c, c, 1) for i, c in enumerate(day1)]
    rows += [("X", NOW + dt.timedelta(days=1, minutes=i), c, c, c, c, 1) for i, c in enumerate(day2)]
    random.Random(3).shuffle(rows)
    df = prices_df(spark, rows).repartition(7)
    out = ind.ema(df, spans=(9,)).toPandas().sort_values("ts")
    ours = out["ema"].to_numpy()
    theirs = list(pd.Series(day1).ewm(span=9).mean()) + list(pd.Series(day2).ewm(span=9).mean())
    assert max(abs(a - b) for a, b in zip(ours, theirs)) < 1e-9


def test_ema_history_long_series_short_span(spark):
    # 20,000 bars over two weeks of continuous minutes; span 2 would overflow a naive r^-i.
    start = NOW.replace(hour=0, minute=0)
    closes = _random_walk(20_000, 11)
    df = closes_df(spark, closes, start=start)
    got = ind.ema_history(df, spans=(2, 9, 50)).toPandas().sort_values(["span", "ts"])
    for span in (2, 9, 50):
        ours = got[got["span"] == span]["ema"].to_numpy()
        theirs = pd.Series(closes).ewm(span=span).mean().to_numpy()
        assert len(ours) == len(theirs)
        assert all(math.isfinite(a) for a in ours)
        assert max(abs(a - b) for a, b in zip(ours, theirs)) < 1e-8


def test_ema_history_with_gappy_sessions(spark):
    # Illiquid ticker: a few bars per day, some days with a single bar.
    rnd = random.Random(5)
    rows, closes = [], []
    for day in range(40):
        for k in range(rnd.choice([1, 1, 2, 5, 30])):
            c = round(50 + rnd.random() * 10, 2)
            closes.append(c)
            rows.append(("Y", NOW + dt.timedelta(days=day, minutes=k), c, c, c, c, 1))
    got = ind.ema_history(prices_df(spark, rows), spans=(21,)).toPandas().sort_values("ts")
    theirs = pd.Series(closes).ewm(span=21).mean().to_numpy()
    assert max(abs(a - b) for a, b in zip(got["ema"].to_numpy(), theirs)) < 1e-9


def test_rsi_history_crosses_sessions(spark):
    rnd = random.Random(9)
    rows, closes = [], []
    for day in range(6):
        for k in range(rnd.choice([3, 8, 20])):
            c = round(20 + rnd.random() * 3, 2)
            closes.append(c)
            rows.append(("Z", NOW + dt.timedelta(days=day, minutes=k), c, c, c, c, 1))
    got = ind.rsi_history(prices_df(spark, rows)).toPandas().sort_values("ts")
    s = pd.Series(closes)
    delta = s.diff().fillna(0)
    g = delta.clip(lower=0).rolling(14).sum()
    lo = (-delta).clip(lower=0).rolling(14).sum()
    expected = (100 * g / (g + lo)).where((g + lo) > 1e-12).dropna()
    assert len(got) == len(expected)
    assert max(abs(a - b) for a, b in zip(got["rsi"].to_numpy(), expected.to_numpy())) < 1e-9


def test_sma_window_full_only(spark):
    closes = [float(i) for i in range(1, 26)]
    rows = ind.sma(closes_df(spark, closes), period=20).orderBy("ts").collect()
    assert len(rows) == 6
    assert rows[0]["sma"] == pytest.approx(sum(range(1, 21)) / 20)


def test_indicator_plan_has_no_python(spark):
    plan = ind.compute_indicators(closes_df(spark, [1.0] * 30))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_magnitude_limit(spark):
    out = ind.compute_indicators(closes_df(spark, [2_000_000.0 + i for i in range(20)]))
    assert out.filter(F.col("indicator_type") == "ema").count() == 0
    assert out.filter(F.col("indicator_type") == "rsi").count() == 7


def test_sma_history_crosses_sessions(spark):
    rnd = random.Random(21)
    rows, closes = [], []
    for day in range(8):
        for k in range(rnd.choice([1, 4, 9, 25])):
            c = round(30 + rnd.random() * 5, 2)
            closes.append(c)
            rows.append(("S", NOW + dt.timedelta(days=day, minutes=k), c, c, c, c, 1))
    got = ind.sma_history(prices_df(spark, rows), period=5).toPandas().sort_values("ts")
    expected = pd.Series(closes).rolling(5).mean().dropna()
    assert len(got) == len(expected)
    assert max(abs(a - b) for a, b in zip(got["sma"].to_numpy(), expected.to_numpy())) < 1e-9


def test_session_zone_moves_the_boundary(spark):
    # 20:00-04:59 UTC: two UTC dates, but one New York evening session.
    start = NOW.replace(hour=20, minute=0)
    df = closes_df(spark, [100 + (i % 7) for i in range(540)], start=start)
    utc = ind.compute_indicators(df).filter("indicator_type = 'ema' AND period = 9").count()
    local = ind.compute_indicators(df, session_zone="America/New_York")
    assert utc == 540
    assert local.filter("indicator_type = 'ema' AND period = 9").count() == 540
    first_local = ind.ema(df, spans=(9,), session_zone="America/New_York").orderBy("ts").collect()
    assert first_local[240]["ema"] != 100 + (240 % 7)
    first_utc = ind.ema(df, spans=(9,)).orderBy("ts").collect()
    assert first_utc[240]["ema"] == 100 + (240 % 7)
