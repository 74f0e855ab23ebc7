"""The daily refresh of stored prices, kept rejects, streamed results and reposted flats."""

import datetime as dt

from pyspark.sql import functions as F
from imoflow.operators import reports
from imoflow.plans import incremental, jobs
from imoflow.session import new_run_folder
from imoflow.sources.store import Store
from imoflow.sources.tables import read_table


def day(n):
    return dt.date(2024, 1, n)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_history_shuffles_no_images(spark, small):
    plan = jobs.replay_history(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    chosen = [line for line in plan.splitlines() if "Aggregate" in line and "min(" in line]
    assert chosen and not any("image_urls" in line for line in chosen)


def test_full_run_stops_at_its_date(spark, small):
    store = Store(spark, new_run_folder(spark, "t-run"))
    last = dt.date(2024, 3, 1)
    incremental.run_once(store, spark, small, last)
    assert store.table("raw_listings").agg(F.max("seen_on")).first()[0] <= last
    good, bad = jobs.page_records(spark, small, until=last)
    pages = read_table(spark, small, "page_snapshots").filter("kind = 'detail' and html is not null")
    assert good.count() + bad.count() == pages.filter(F.to_date("fetched_at") <= F.lit(last)).count()
    assert store.table("extraction_rejects").count() == bad.count()


def test_relisted(spark):
    gone = spark.createDataFrame([("a", "u1", day(5)), ("b", "u2", day(5)), ("c", "u3", day(5))], "raw_id string, old_url string, gone_on date")
    records = [("a", "u1", 1), ("a", "n2", 9), ("a", "n1", 9), ("a", "n0", 12), ("b", "u9", 4), ("b", "u9", 8), ("b", None, 9), ("c", "u3", 1), ("c", "u3", 8)]
    records = spark.createDataFrame([(r, u, day(d)) for r, u, d in records * 2], "raw_id string, url string, seen_on date")
    assert rows_of(reports.relisted(gone, records)) == [("a", "u1", "n1", day(5), day(9), 4)]
