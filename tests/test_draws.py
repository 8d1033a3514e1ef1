"""Draw-series jobs against SQL, plus warm-up and leakage checks."""

import pytest
from pyspark.sql import functions as F

from ticketlake.operators import draws as D
from ticketlake.plans import draws as DR
from tests.conftest import assert_same_rows, data_dir

CASES = [
    (DR.ingest_draw_workbooks, DR.INGEST_DRAW_WORKBOOKS_SQL),
    (DR.select_game_series, DR.SELECT_GAME_SERIES_SQL),
    (DR.series_coverage, DR.SERIES_COVERAGE_SQL),
    (DR.calendar_features, DR.CALENDAR_FEATURES_SQL),
    (DR.jackpot_features, DR.JACKPOT_FEATURES_SQL),
    (DR.lag_rolling_features, DR.LAG_ROLLING_FEATURES_SQL),
    (DR.draw_features, DR.DRAW_FEATURES_SQL),
    (DR.complete_feature_rows, DR.COMPLETE_FEATURE_ROWS_SQL),
    (DR.holdout_by_days, DR.HOLDOUT_BY_DAYS_SQL),
    (DR.expanding_folds, DR.EXPANDING_FOLDS_SQL),
    (DR.last_n_per_series, DR.LAST_N_PER_SERIES_SQL),
    (DR.warmup_context, DR.WARMUP_CONTEXT_SQL),
    (DR.validate_forecast_requests, DR.VALIDATE_FORECAST_REQUESTS_SQL),
    (DR.future_days, DR.FUTURE_DAYS_SQL),
    (DR.validate_allocation_requests, DR.VALIDATE_ALLOCATION_REQUESTS_SQL),
    (DR.validate_score_requests, DR.VALIDATE_SCORE_REQUESTS_SQL),
]


@pytest.mark.parametrize("dir_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql, dir_name):
    assert_same_rows(job(spark, data_dir(dir_name)), sql, dir_name, rel=1e-9)


def test_unknown_game_fails(spark):
    with pytest.raises(ValueError, match="Powerball"):
        DR.select_game_series(spark, data_dir("sf0.001"), "powerball")


def test_bad_date_cell_fails(spark):
    # A made-up sheet row whose date cell is not a date.
    cells = spark.createDataFrame(
        [("PowerBall_All.xlsx", 2, "next Tuesday", "100", "5")],
        "file_name string, sheet_row int, jackpot_date string, draw_sales string, jackpot string",
    )
    with pytest.raises(Exception, match="bad date cell"):
        D.parse_sheet_rows(cells).collect()


def test_warmup_features_equal_frame_features(spark):
    d = data_dir("sf0.01")
    got = {(r.game_name, r.sheet_row): r for r in DR.warmup_context(spark, d).collect()}
    series = DR.holdout_frames(spark, d)
    frames = D.context_frames(series, ["game_name"])
    feats = D.draw_features(frames.drop("is_context").where("true"), ["game_name"])
    assert got
    expect = {(r.game_name, r.sheet_row): r for r in feats.where(F.col("role") == "test").collect()}
    assert set(got) == set(expect)
    for k, r in got.items():
        assert r.sales_lag_14 == expect[k].sales_lag_14


def test_features_do_not_see_the_future(spark):
    d = data_dir("sf0.01")
    s = DR.draw_series(spark, d)
    base = D.draw_features(s).where("game_name = 'Powerball'").orderBy("draw_date", "sheet_row").collect()
    cut = base[len(base) // 2].draw_date
    perturbed = s.withColumn(
        "draw_sales", F.when(F.col("draw_date") > F.lit(cut), F.col("draw_sales") * 10).otherwise(F.col("draw_sales"))
    )
    after = D.draw_features(perturbed).where("game_name = 'Powerball'").orderBy("draw_date", "sheet_row").collect()
    for a, b in zip(base, after):
        if a.draw_date <= cut:
            assert [a[f] for f in D.LAG_FEATURES] == [b[f] for f in D.LAG_FEATURES]
