"""Price history: the transition table, replay against the daily loop, and streaming."""

import datetime as dt

from pyspark.sql import functions as F

from imoflow.operators import history as hx

D = dt.date


def listings(spark, rows):
    return spark.createDataFrame(rows, "raw_id string, url string, published_on date, price bigint")


def daily(spark, rows):
    return spark.createDataFrame(rows, "url string, observed_on date, price bigint")


def test_replay_example(spark):
    # Seed 100 on day 0; days 1-5 observe 100, 0, 90, NULL, 80.
    ls = listings(spark, [("r", "u", D(2024, 1, 1), 100)])
    obs = daily(spark, [("u", D(2024, 1, 2), 100), ("u", D(2024, 1, 3), 0), ("u", D(2024, 1, 4), 90), ("u", D(2024, 1, 5), None), ("u", D(2024, 1, 6), 80)])
    got = sorted(tuple(r) for r in hx.replay_history(ls, obs).collect())
    assert got == [
        ("r", 1, 100, "modificat", D(2024, 1, 1), D(2024, 1, 4)),
        ("r", 2, 90, "inactiv", D(2024, 1, 4), D(2024, 1, 5)),
    ]


def test_replay_ignores_unobserved_and_early_days(spark):
    ls = listings(spark, [("a", "u", D(2024, 1, 5), 10), ("b", None, D(2024, 1, 1), 7)])
    obs = daily(spark, [("u", D(2024, 1, 4), None), ("u", D(2024, 1, 5), 12)])
    got = sorted(tuple(r) for r in hx.replay_history(ls, obs).collect())
    assert got == [
        ("a", 1, 10, "modificat", D(2024, 1, 5), D(2024, 1, 5)),
        ("a", 2, 12, "activ", D(2024, 1, 5), None),
        ("b", 1, 7, "activ", D(2024, 1, 1), None),
    ]


def test_transition_table(spark):
    """All eight (observed, has activ row) cases of one refresh day."""
    day = D(2024, 2, 1)
    last = spark.createDataFrame(
        [(k, 1, 50, "activ", D(2024, 1, 1), None) for k in ("null_a", "zero_a", "diff_a", "same_a")]
        + [(k, 1, 50, "modificat", D(2024, 1, 1), D(2024, 1, 10)) for k in ("null_n", "zero_n", "diff_n", "same_n")],
        "raw_id string, version int, price bigint, status string, valid_from date, valid_to date",
    )
    obs = {"null": None, "zero": 0, "diff": 70, "same": 50}
    attached = spark.createDataFrame(
        [(f"{k}_{s}", obs[k], 50) for k in obs for s in ("a", "n")], "raw_id string, observed_price bigint, fact_price bigint"
    )
    changed, added = hx.apply_day(last, attached, day)
    ch = {r.raw_id: (r.status, r.valid_to) for r in changed.collect()}
    ad = {r.raw_id: (r.version, r.price, r.status, r.valid_from) for r in added.collect()}
    assert ch == {"null_a": ("inactiv", day), "diff_a": ("modificat", day)}
    assert ad == {
        "zero_n": (2, 50, "activ", day),
        "diff_a": (2, 70, "activ", day),
        "diff_n": (2, 70, "activ", day),
        "same_n": (2, 50, "activ", day),
    }


def test_loop_equals_replay(spark, small):
    from imoflow.plans import daily, jobs

    loop = set(tuple(r) for r in daily.daily_refresh_loop(spark, small).collect())
    last_day = jobs._t(spark, small, "observations").agg(F.max("observed_on")).first()[0]
    seen = jobs.landed_rows(spark, small).filter(F.col("seen_on") <= F.lit(last_day)).select("raw_id")
    replay = set(tuple(r) for r in jobs.replay_history(spark, small).join(seen, "raw_id", "left_semi").collect())
    assert loop == replay
    by_listing = {}
    for r in loop:
        by_listing.setdefault(r[0], []).append(r)
    for rows in by_listing.values():
        rows.sort(key=lambda r: r[1])
        assert [r[1] for r in rows] == list(range(1, len(rows) + 1))
        assert sum(r[3] == "activ" for r in rows) <= 1
        for a, b in zip(rows, rows[1:]):
            assert a[5] == b[4] and a[3] == "modificat"
