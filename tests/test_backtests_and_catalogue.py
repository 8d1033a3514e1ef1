"""The daily sales table, par levels set weeks ahead, and models found through the catalogue."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ticketlake.operators import panel as P
from ticketlake.plans import allocation, daily_sales, forecasting, models
from ticketlake.sources import catalogue
from ticketlake.sources.sinks import load_model_table
from tests.conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_daily_game_sales(spark, folder):
    assert_same_rows(daily_sales.daily_game_sales(spark, data_dir(folder)), daily_sales.DAILY_GAME_SALES_SQL, folder)


def test_horizon_par_backtest_against_a_plain_loop(spark):
    folder = data_dir("sf0.001")
    got = {r.horizon_weeks: r for r in forecasting.horizon_par_backtest(spark, folder).collect()}
    ctx = allocation.PanelContext(spark, folder)
    panel = ctx.panel.select(P.LOC, "week_index", P.AMOUNT).toPandas()
    totals = ctx.system.toPandas().set_index("week_index").sort_index()
    trees = load_model_table(spark, forecasting.system_model(spark, folder))
    last = int(totals.index.max())
    origins = list(range(last - 52, last))
    rows, errors = [], []
    history = pd.concat([totals[totals.index <= o].reset_index().assign(origin=o) for o in origins])
    steps = forecasting.recursive_forecast(trees, spark.createDataFrame(history), 8, by="origin").collect()
    forecast = {(r.origin, r.step): r.predicted_system_sales for r in steps}
    for o in origins:
        recent = panel[(panel.week_index > o - 13) & (panel.week_index <= o)].groupby(P.LOC)[P.AMOUNT].mean().dropna()
        share = recent / recent.sum()
        for h in range(1, min(8, last - o) + 1):
            sold = panel[(panel.week_index == o + h) & panel[P.AMOUNT].notna()]
            par = 1.10 * sold[P.LOC].map(share).fillna(0.0) * forecast[o, h]
            rows.append(pd.DataFrame({"h": h, "amount": sold[P.AMOUNT], "par": par}))
            actual = totals.system_sales[o + h]
            errors.append((h, abs(actual - forecast[o, h]) / abs(actual)))
    rows, errors = pd.concat(rows), pd.DataFrame(errors, columns=["h", "e"])
    assert sorted(got) == list(range(1, 9))
    for h, part in rows.groupby("h"):
        assert got[h].n_location_weeks == len(part)
        assert got[h].stock_out_rate == pytest.approx((part.amount > part.par).mean(), abs=1e-3)
        assert got[h].overstock_rate == pytest.approx((part.par - part.amount).clip(lower=0).sum() / part.amount.sum(), abs=1e-4)
        assert got[h].system_mape == pytest.approx(errors[errors.h == h].e.mean(), abs=1e-4)


def test_later_sales_change_no_earlier_share(spark):
    ctx = allocation.PanelContext(spark, data_dir("sf0.001"))
    origin = ctx.last_week - 5
    changed = ctx.panel.withColumn(P.AMOUNT, F.when(F.col("week_index") > origin, F.lit(1e6)).otherwise(F.col(P.AMOUNT)))
    pick = lambda panel: {r[P.LOC]: r.share for r in P.shares_by_origin(panel, origin - 3, ctx.last_week).where(F.col("origin") == origin).collect()}
    known = {r[P.LOC]: r.share for r in P.current_location_shares(ctx.panel.where(F.col("week_index") <= origin), m=origin).collect()}
    assert pick(ctx.panel) == pick(changed) == pytest.approx(known)


def test_models_are_found_and_loaded_from_the_catalogue(spark):
    found = {r.model_name: r for r in models.load_latest_models(spark, data_dir("sf0.001")).collect()}
    names = {"forecast-fantasy-5", "forecast-mega-millions", "forecast-powerball", "forecast-the-pick", "forecast-triple-twist"}
    assert set(found) >= names | {"location-system-forecast", "segmentation-player-kmeans", "anomaly-retailer-claims"}
    assert all(r.is_loaded and r.version >= 1 for r in found.values())
    # A later session knows nothing but the work folder, and fits nothing.
    again = {r.model_name: r.version for r in models.loaded_models(spark.newSession()).collect()}
    assert again == {name: r.version for name, r in found.items()}
    # Changed data adds a version; a save without a catalogue row doesn't.
    before = catalogue.latest(spark, "location-system-forecast").first()
    catalogue.register(spark, {"location-system-forecast": "system"}, before["path"], "other data")
    after = catalogue.latest(spark, "location-system-forecast").first()
    assert (after["version"], after["path"]) == (before["version"] + 1, before["path"])
    assert catalogue.latest(spark, "location-system-forecast", before["trained_on"]).first() == before
