"""Allocation jobs against their SQL statements, on the small and the dirty tables."""

import pytest
from pyspark.sql import functions as F

from ticketlake.plans import allocation as A
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (A.week_index, A.WEEK_INDEX_SQL),
    (A.system_series, A.SYSTEM_SERIES_SQL),
    (A.holdout_by_weeks, A.HOLDOUT_BY_WEEKS_SQL),
    (A.rolling_location_shares, A.ROLLING_LOCATION_SHARES_SQL),
    (A.naive_location_forecast, A.NAIVE_LOCATION_FORECAST_SQL),
    (A.current_location_shares, A.CURRENT_LOCATION_SHARES_SQL),
    (A.future_weeks, A.FUTURE_WEEKS_SQL),
    (A.next_week_par_levels, A.NEXT_WEEK_PAR_LEVELS_SQL),
    (A.allocate_naive_system_forecast, A.ALLOCATE_NAIVE_SYSTEM_FORECAST_SQL),
    (A.naive_total_stockout_backtest, A.NAIVE_TOTAL_STOCKOUT_BACKTEST_SQL),
    (A.system_features, A.SYSTEM_FEATURES_SQL),
]


@pytest.mark.parametrize("dir_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, dir_name):
    assert_same_rows(job(spark, data_dir(dir_name)), sql, dir_name, rel=1e-7)


def test_rolling_shares_sum_to_one(spark):
    df = A.rolling_location_shares(spark, data_dir("sf0.001"))
    sums = df.groupBy("week_index").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1) < 1e-9 or r.s == 0 for r in sums)


def test_recursive_naive_forecast(spark):
    d = data_dir("sf0.001")
    got = A.recursive_naive_system_forecast(spark, d).orderBy("step").collect()
    hist = [r.system_sales for r in A.system_series(spark, d).orderBy("week_index").collect()]
    for r in got:
        last = hist[-13:]
        expect = sum(last) / len(last)
        assert r.predicted_system_sales == pytest.approx(expect, rel=1e-12)
        hist.append(expect)
    assert [r.step for r in got] == list(range(1, 9))
