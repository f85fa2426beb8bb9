"""Forecast rules on small built series."""

from datetime import date

import pytest

from fleetlake.operators.forecast import forecast_next_day


def series(spark, rows):
    return spark.createDataFrame(rows, "organization_id string, day date, periods long, tracks long, "
                                       "distance_per_period_m double")


def test_linear_series_trend_is_exact_and_constant_series_is_flat(spark):
    rows = [("lin", date(2026, 3, d), 1, 1, 100.0 + 10 * d) for d in range(1, 8)]
    rows += [("flat", date(2026, 3, d), 2, 3, 50.0) for d in (1, 3, 4)]
    rows += [("one", date(2026, 3, 9), 1, 1, 7.0), ("none", date(2026, 3, 9), 1, 1, None)]
    got = {r.organization_id: r for r in forecast_next_day(series(spark, rows)).collect()}
    assert set(got) == {"lin", "flat", "one"}
    assert got["lin"].forecast_day == date(2026, 3, 8)
    assert got["lin"].trend_forecast_m == pytest.approx(180.0)
    assert got["lin"].last_value_m == 170.0
    w = [0.7 ** (7 - d) for d in range(1, 8)]
    assert got["lin"].ewma_forecast_m == pytest.approx(sum(wi * (100 + 10 * d) for wi, d in zip(w, range(1, 8))) / sum(w))
    assert got["flat"].ewma_forecast_m == pytest.approx(50.0)
    assert got["flat"].trend_forecast_m == pytest.approx(50.0)
    assert got["one"].trend_forecast_m == 7.0 and got["one"].history_days == 1
