"""Reports against brute-force computations over the same rows."""

import math

from pyspark.sql import functions as F

from imoflow.functions import text
from imoflow.functions.keys import fingerprint
from imoflow.operators import landing as lx
from imoflow.plans import jobs


def valid_rows(spark, folder):
    rows = lx.validation_reason(jobs._records(spark, folder)).filter("valid")
    return rows.select(
        "record_id", "seen_on", "price", "transaction_type", text.canonical_place("county").alias("county"), fingerprint().alias("raw_id")
    ).collect()


def test_approx_quantiles_rank_tolerance(spark, medium):
    rows = valid_rows(spark, medium)
    groups = {}
    for r in rows:
        if r.transaction_type is not None:
            groups.setdefault((r.county, r.transaction_type), []).append(r.price)
    got = {(r.county, r.transaction_type): r for r in jobs.approx_price_quantiles(spark, medium).collect()}
    assert set(got) == set(groups)
    for key, prices in groups.items():
        prices.sort()
        n = len(prices)
        out = got[key]
        assert out.n == n
        tol = max(1, math.ceil(0.01 * n))
        for p, v in ((0.1, out.p10), (0.5, out.p50), (0.9, out.p90)):
            assert v in prices
            target = math.ceil(p * n)
            lo, hi = prices.index(v) + 1, n - prices[::-1].index(v)
            assert lo - tol <= target <= hi + tol, (key, p)


def test_approx_distinct_within_five_percent(spark, medium):
    rows = valid_rows(spark, medium)
    exact, records = {}, {}
    for r in rows:
        exact.setdefault(r.seen_on, set()).add(r.raw_id)
        records.setdefault(r.seen_on, set()).add(r.record_id)
    for r in jobs.approx_distinct_listings(spark, medium).collect():
        assert r.n_rows == len(records[r.seen_on])
        assert abs(r.approx_flats - len(exact[r.seen_on])) <= 0.05 * len(exact[r.seen_on])


def test_median_per_sqm_brute_force(spark, medium):
    view = jobs.listing_view_from(jobs.normalized_batch(spark, medium), jobs.replay(spark, medium))
    rows = view.filter((F.col("area") > 0) & F.col("transaction_type").isNotNull()).select(
        "county", "locality", "transaction_type", (F.col("price") / F.col("area")).alias("v")
    ).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.county, r.locality, r.transaction_type), []).append(r.v)
    got = {(r.county, r.locality, r.transaction_type): r for r in jobs.locality_price_per_sqm(spark, medium).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        vals.sort()
        n = len(vals)
        want = vals[n // 2] if n % 2 else (vals[n // 2 - 1] + vals[n // 2]) / 2
        assert got[key].n == n and abs(got[key].median_per_sqm - want) < 1e-9 * max(1.0, abs(want))
