"""Approximate reports stay within their stated error of the exact values."""

import pandas as pd
import pytest

from stayflow.operators import reports
from stayflow.sources import Tables


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_distinct_clients_within_two_percent(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = {r.date: r.distinct_clients for r in
           reports.approx_distinct_clients_daily(Tables(spark, path).request_log).collect()}
    log = pd.read_parquet(f"{path}/request_log.parquet")
    exact = log.assign(date=log.ts.dt.tz_convert("UTC").dt.date).groupby("date").client.nunique().to_dict()
    assert set(got) == set(exact)
    assert all(abs(got[d] - n) <= 0.02 * n for d, n in exact.items())


def test_distinct_clients_large_cardinality(spark):
    """Made-up log: 200,000 distinct clients on one day and 3 on another."""
    df = spark.range(200_000).selectExpr("TIMESTAMP '2026-01-01 10:00:00' AS ts",
                                         "concat('10.0.', CAST(id AS STRING)) AS client")
    df = df.unionByName(spark.createDataFrame(
        [("2026-01-02 00:00:00", c) for c in ("a", "b", "c", "a")], "ts string, client string")
        .selectExpr("CAST(ts AS TIMESTAMP) AS ts", "client"))
    got = {str(r.date): r.distinct_clients for r in reports.approx_distinct_clients_daily(df).collect()}
    assert abs(got["2026-01-01"] - 200_000) <= 0.02 * 200_000
    assert got["2026-01-02"] == 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stay_length_percentiles_within_rank_tolerance(spark, folder, request):
    path = request.getfixturevalue(folder)
    got = {r.cottage_id: r for r in reports.approx_stay_length_percentiles(Tables(spark, path).bookings).collect()}
    bk = pd.read_parquet(f"{path}/bookings.parquet")
    bk = bk[bk.cottage_id.notna() & (bk.check_out_date > bk.check_in_date)]
    nights = (pd.to_datetime(bk.check_out_date) - pd.to_datetime(bk.check_in_date)).dt.days
    for cottage, values in nights.groupby(bk.cottage_id):
        ordered = sorted(values)
        n = len(ordered)
        row = got[int(cottage)]
        assert row.stays == n
        slack = max(1, 0.01 * n)
        for q, value in ((0.5, row.p50_nights), (0.9, row.p90_nights)):
            ranks = [i + 1 for i, v in enumerate(ordered) if v == value]
            assert ranks and min(abs(r - q * n) for r in ranks) <= slack + 1
