"""Tests that forecasts pass bounded batches of daily rows to Python, regardless of the number of assets per task."""

from datetime import date, timedelta

import pytest

from tickerloom.models import forecasts

pytestmark = pytest.mark.usefixtures("light_batches")

ASSETS, DAYS, SCORED = 200, 400, 100
CUTOFF = date(1970, 1, 1) + timedelta(DAYS - SCORED)


def make_daily_values_df(spark, name: str):
    return spark.range(ASSETS * DAYS).selectExpr(
        f"string(id DIV {DAYS}) AS asset",
        f"date_from_unix_date(int(id % {DAYS})) AS date",
        f"2 + sin(id) AS {name}",
    )


def test_volatility_forecast_uses_bounded_batches(spark, store):
    predictions = forecasts.forecast_volatility(
        store.table("model"), make_daily_values_df(spark, "rate_of_return"), CUTOFF
    )

    assert predictions.filter("predicted >= 0").count() == ASSETS * (SCORED - 7)


def test_volume_forecast_uses_bounded_batches(spark, store):
    predictions = forecasts.forecast_volume(
        store.table("model"), make_daily_values_df(spark, "volume"), CUTOFF
    )

    assert predictions.filter("abs(predicted) < 10").count() == ASSETS * SCORED


def test_drawdown_risk_forecast_uses_bounded_batches(spark, store):
    predictions = forecasts.forecast_drawdown_risk(
        store.table("model"), make_daily_values_df(spark, "price"), CUTOFF
    )

    assert predictions.filter("risk BETWEEN 0 AND 1").count() == ASSETS * (SCORED - 30)
