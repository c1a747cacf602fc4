"""Tests for the seasonal and additive models, and hierarchical jobs with no SQL equivalent."""

from datetime import date

import numpy as np
import pytest

from shelfcast.models.additive import AdditiveModel
from shelfcast.models.seasonal import SeasonalDesign, fit_with_intervals
from shelfcast.operators.lookups import create_local_df
from shelfcast.plans import hierarchical, hierarchical_sql, panels_sql
from shelfcast.schema import LABEL, PAIR_KEYS
from tests.support import (
    mse,
    collect_sorted_rows,
    run_sql,
    build_seasonal_design_matrix,
)

PERIODS = np.arange(35)
SEASON = 10 * np.sin(PERIODS * np.pi / 6)


@pytest.mark.parametrize("launch", [0, 7, 20])
def test_seasonal_weights_match_least_squares(launch):
    history = range(launch, 34)
    expected = build_seasonal_design_matrix([34, 36]) @ np.linalg.pinv(
        build_seasonal_design_matrix(history)
    )
    weights = np.array(
        [SeasonalDesign(history).weights(period) for period in (34, 36)], float
    )
    np.testing.assert_allclose(weights, expected, atol=1e-12)


def test_short_history_falls_back_to_linear_trend_or_last_value():
    assert SeasonalDesign(range(32, 34)).weights(35) == [-2, 3]
    assert SeasonalDesign(range(33, 34)).weights(35) == [1]


def test_exact_fit_has_zero_width_interval_for_large_values(spark):
    y = [1e7 + 2 * t + 30 * (t % 12 == 10) for t in range(34)]
    row = fit_with_intervals(
        create_local_df(spark, [(y,)], "y array<double>"), [34]
    ).first()
    assert [row.yhat_lower, row.yhat, row.yhat_upper] == pytest.approx(
        [1e7 + 98] * 3, abs=1e-6
    )
    assert (row.ds, row.y) == (date(2015, 11, 1), None)


def assert_valid_components(y, trend, seasonal):
    """Assert zero-mean yearly seasonality, a linear trend tail and MSE no worse than without changepoints."""
    np.testing.assert_allclose(seasonal[:, 12:], seasonal[:, :-12], atol=1e-6)
    np.testing.assert_allclose(seasonal[:, :12].sum(axis=1), 0, atol=1e-6)
    np.testing.assert_allclose(np.diff(trend[:, 26:], 2), 0, atol=1e-6)
    design = build_seasonal_design_matrix(range(34))
    baseline_fits = y @ design @ np.linalg.pinv(design)
    for series, fitted, baseline in zip(y, (trend + seasonal)[:, :34], baseline_fits):
        assert mse(fitted, series) <= mse(baseline, series) + 1e-9


def test_additive_model_fits_trend_changepoint():
    trend = 200 + 6 * PERIODS - 11 * np.maximum(PERIODS - 18, 0)
    fit = AdditiveModel(34).fit((trend + SEASON)[None, :34])
    np.testing.assert_allclose(fit.trend[0], trend, rtol=0.02)
    np.testing.assert_allclose(fit.seasonal[0], SEASON, atol=1)


def test_slope_changes_satisfy_lasso_optimality_conditions():
    rng = np.random.default_rng(0)
    slopes = np.cumsum(rng.normal(0, 0.005, (50, 34)), axis=1)
    y = np.cumsum(slopes, axis=1) + rng.normal(0, 0.02, (50, 34))
    model = AdditiveModel(34)
    changes = model.slope_changes(y)
    subgradient = (y @ model.net_bends[:34] - changes @ model.gram) / model.penalty(y)
    assert changes.any(axis=1).mean() > 0.5
    assert np.abs(subgradient).max() < 1.01
    np.testing.assert_allclose(
        subgradient[changes != 0], np.sign(changes[changes != 0]), atol=0.01
    )


def test_additive_fit_scales_with_input_and_is_independent_of_other_series():
    rng = np.random.default_rng(1)
    y = np.vstack(
        [np.zeros(34), np.cumsum(rng.poisson(3, (40, 34)) - 3.0, axis=1), np.eye(34)]
    )
    model = AdditiveModel(34)
    fit = model.fit(y)
    assert_valid_components(y, fit.trend, fit.seasonal)
    assert not fit.trend[0].any() and not fit.seasonal[0].any()
    np.testing.assert_allclose(
        model.fit(2 * y[5:6]).trend, 2 * fit.trend[5:6], atol=1e-8
    )


@pytest.mark.parametrize("months", [1, 2, 3, 13, 14])
def test_additive_model_extrapolates_linear_trend_from_short_history(months):
    linear_series = 5.0 + np.arange(months + 1) * (months > 1)
    fit = AdditiveModel(months).fit(linear_series[None, :-1])
    np.testing.assert_allclose((fit.trend + fit.seasonal)[0], linear_series, atol=1e-8)


def test_additive_intervals_have_about_80_percent_holdout_coverage():
    rng = np.random.default_rng(2)
    trend_changes = rng.normal(0, 2, (2000, 1)) * np.maximum(
        PERIODS - rng.integers(5, 22, (2000, 1)), 0
    )
    y = 200 + SEASON + trend_changes + rng.normal(0, 6, (2000, 35))
    fit = AdditiveModel(34).fit(y[:, :34])
    errors = np.abs(fit.trend + fit.seasonal - y)[:, 34]
    assert 0.72 < np.mean(errors <= 1.281552 * fit.deviation[:, 34]) < 0.88


def test_additive_forecasts_and_intervals_are_consistent(spark, odd_dir):
    sort_keys = ["level", "shop_id", "date_block_num"]
    fits_pdf, intervals_pdf, reference_pdf = (
        table.to_pandas().sort_values(sort_keys, ignore_index=True)
        for table in (
            hierarchical.additive_series_forecast(spark, odd_dir).toArrow(),
            hierarchical.additive_forecast_intervals(spark, odd_dir).toArrow(),
            run_sql(hierarchical_sql.SERIES_FORECAST_INTERVALS, odd_dir),
        )
    )
    assert fits_pdf[[*sort_keys, "y"]].equals(reference_pdf[[*sort_keys, "y"]])
    y, trend, seasonal = (
        fits_pdf[name].to_numpy().reshape(-1, 35) for name in ("y", "trend", "seasonal")
    )
    assert_valid_components(y[:, :34], trend, seasonal)
    np.testing.assert_allclose(fits_pdf.yhat, fits_pdf.trend + fits_pdf.seasonal)
    np.testing.assert_allclose(intervals_pdf.yhat, fits_pdf.yhat, atol=1e-9)
    assert intervals_pdf.eval("yhat_lower < yhat < yhat_upper").all()


@pytest.mark.parametrize(
    ("job", "period", "column", "floor"),
    [
        (hierarchical.forecast_top_down_additive, 22, "share_of_total", -np.inf),
        (hierarchical.forecast_middle_out_additive, 33, "share_of_shop", 0),
    ],
)
def test_additive_parent_forecasts_are_disaggregated_by_share(
    spark, odd_dir, job, period, column, floor
):
    series_df = hierarchical.additive_series_forecast(spark, odd_dir).where(
        "date_block_num = 34"
    )
    parent_forecasts = dict(collect_sorted_rows(series_df, "shop_id", "yhat"))
    shares = run_sql(
        f"""select id, shop_id, coalesce({column}, 0) part from forecast_targets
            left join (from ({panels_sql.MONTHLY_SHARES}) where date_block_num = {period})
            using (shop_id, item_id) order by id""",
        odd_dir,
    )
    for row, target in zip(
        collect_sorted_rows(job(spark, odd_dir)), shares.to_pylist(), strict=True
    ):
        parent_forecast = parent_forecasts.get(
            target["shop_id"] if floor == 0 else None, 0
        )
        forecast = max(target["part"] * parent_forecast, floor)
        assert row == pytest.approx(
            (target["id"], target["part"], parent_forecast, forecast), abs=1e-8
        )


def test_additive_bottom_up_fits_each_shop_item_series(spark, odd_dir):
    result = (
        hierarchical.forecast_bottom_up_additive(spark, odd_dir).toArrow().sort_by("id")
    )
    y, trend, seasonal = (
        np.array(result[name].to_pylist()) for name in ("y", "trend", "seasonal")
    )
    monthly_sums = run_sql(
        f"from forecast_targets left join ({panels_sql.PAIR_MONTH_SUMS}) using (shop_id, item_id)",
        odd_dir,
    )
    assert (
        y
        == monthly_sums.sort_by("id")
        .drop_columns(["id", *PAIR_KEYS])
        .to_pandas()
        .fillna(0)
    ).all(axis=None)
    assert_valid_components(y, trend, seasonal)
    np.testing.assert_allclose(
        result[LABEL], np.maximum(trend[:, 34] + seasonal[:, 34], 0)
    )
