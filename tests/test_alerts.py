import datetime as dt

import pytest

from candela.operators import alerts as al
from helpers import NOW, at, indicators_df, prices_df, rules_df


@pytest.fixture
def rules(spark):
    return rules_df(spark, [
        ("r_close", "AAPL close > 260", " aapl", "close", None, "gt", 260.0, 600, "AAPL crossed 260", False),
        ("r_low", "AAPL close < 250", "AAPL", "close", None, "lt", 250.0, 60, None, False),
        ("r_rsi", "AAPL rsi > 70", "AAPL", "rsi", 14, "gt", 70.0, 600, "", False),
        ("r_paused", "paused", "AAPL", "close", None, "gt", 0.0, 600, None, True),
        ("r_ghost", "ghost", "NOPE", "close", None, "gt", 1.0, 600, "no such ticker", False),
    ])


def _prices(spark, closes_by_minute):
    return prices_df(spark, [("AAPL", at(m), c, c, c, c, 1) for m, c in closes_by_minute])


def test_equality_does_not_fire(spark, rules):
    prices = _prices(spark, [(0, 260.0)])
    inds = indicators_df(spark, [("AAPL", at(0), "rsi", 70.0, 14)])
    got = {r["rule_id"]: r["state"] for r in al.evaluate_alerts(rules, prices, inds, at(0)).collect()}
    assert got == {"r_close": "normal", "r_low": "normal", "r_rsi": "normal", "r_ghost": "no_data"}


def test_firing_and_lookback_edges(spark, rules):
    prices = _prices(spark, [(0, 261.0), (5, 255.0)])
    inds = indicators_df(spark, [("AAPL", at(0), "rsi", 80.0, 14)])
    at5 = {r["rule_id"]: r for r in al.evaluate_alerts(rules, prices, inds, at(5)).collect()}
    assert at5["r_close"]["state"] == "normal" and at5["r_close"]["last_value"] == 255.0
    at10 = {r["rule_id"]: r["state"] for r in al.evaluate_alerts(rules, prices, inds, at(10)).collect()}
    assert at10["r_rsi"] == "firing"          # exactly 600 s back is still inside
    late = {r["rule_id"]: r for r in al.evaluate_alerts(rules, prices, inds, at(16)).collect()}
    assert late["r_close"]["state"] == "no_data" and late["r_close"]["last_ts"] is None


def test_transitions_and_messages(spark, rules):
    prices = _prices(spark, [(0, 255.0), (2, 261.0), (4, 259.0)])
    inds = indicators_df(spark, [("AAPL", at(0), "rsi", 50.0, 14)])
    changes = al.alert_transitions(rules, prices, inds, at(0), at(20))
    got = sorted((r["rule_id"], r["tick"], r["from_state"], r["to_state"]) for r in changes.collect())

    def t(m):
        return at(m).replace(tzinfo=None)

    assert ("r_close", t(2), "normal", "firing") in got
    assert ("r_close", t(4), "firing", "normal") in got
    assert ("r_close", t(15), "normal", "no_data") in got
    assert ("r_ghost", t(0), "normal", "no_data") in got
    assert ("r_low", t(6), "normal", "no_data") in got
    assert not any(r[0] == "r_paused" for r in got)
    msgs = {(r["rule_id"], r["tick"]): r for r in al.alert_messages(changes, rules).collect()}
    fire = msgs[("r_close", t(2))]
    assert fire["status"] == "firing" and fire["subject"] == "AAPL close > 260 (firing)"
    assert fire["message"] == "[AAPL] AAPL crossed 260 — state: firing"
    assert msgs[("r_close", t(4))]["status"] == "resolved"
    assert ("r_ghost", t(0)) not in msgs


def test_empty_summary_uses_title(spark, rules):
    prices = _prices(spark, [(0, 1.0)])
    inds = indicators_df(spark, [("AAPL", at(0), "rsi", 90.0, 14), ("AAPL", at(1), "rsi", 10.0, 14)])
    changes = al.alert_transitions(rules, prices, inds, at(0), at(1))
    msg = sorted((r for r in al.alert_messages(changes, rules).collect() if r["rule_id"] == "r_rsi"),
                 key=lambda r: r["tick"])
    assert msg[0]["message"] == "[AAPL] AAPL rsi > 70 — state: firing"
    assert msg[1]["status"] == "resolved"


def test_replay_matches_pointwise_evaluation(spark, rules):
    prices = _prices(spark, [(0, 250.0), (1, 262.0), (3, 249.0), (9, 261.0), (30, 240.0)])
    inds = indicators_df(spark, [("AAPL", at(2), "rsi", 75.0, 14)])
    start, end = at(0), at(45)
    changes = {(r["rule_id"], r["tick"]): r["to_state"]
               for r in al.alert_transitions(rules, prices, inds, start, end).collect()}
    prev = {}
    t = start
    while t <= end:
        states = {r["rule_id"]: r["state"] for r in al.evaluate_alerts(rules, prices, inds, t).collect()}
        for rid, st in states.items():
            if st != prev.get(rid, "normal"):
                assert changes.get((rid, t.replace(tzinfo=None))) == st
            else:
                assert (rid, t.replace(tzinfo=None)) not in changes
        prev = states
        t += dt.timedelta(minutes=3)
        if t > end:
            break
        # skip minutes in between only for speed; fill prev with the state just before t
        before = {r["rule_id"]: r["state"] for r in
                  al.evaluate_alerts(rules, prices, inds, t - dt.timedelta(minutes=1)).collect()}
        prev = before
    assert NOW.tzinfo is not None
