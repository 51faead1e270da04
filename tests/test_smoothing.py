"""Seasonal adjustment and small-area rates against planted and directly computed values."""

from __future__ import annotations

import numpy as np
import pytest

from surveytab.operators.series import area_level_fit, trend_and_season
from surveytab.plans.smoothing import seasonally_adjusted_series, small_area_card_rates


def test_a_planted_trend_and_swing_are_recovered():
    at = np.arange(40)
    trend, swing = 500 + 3.0 * at, np.array([10.0, -4.0, 1.0, -7.0])
    value = trend + swing[at % 4]
    value[[3, 17, 18]] = np.nan
    found = trend_and_season(at, at % 4, value, 1600)
    assert found[0] == pytest.approx(trend) and found[1] == pytest.approx(swing)


def test_the_split_is_the_least_and_moves_with_a_constant():
    dice = np.random.default_rng(1)
    at = np.delete(np.arange(30), [5, 6])
    value = 100 + np.cumsum(dice.normal(size=28)) + dice.normal(size=4)[at % 4]

    def cost(trend, season):
        return ((value - trend[at] - season[at % 4]) ** 2).sum() + 1600 * (np.diff(trend, n=2) ** 2).sum()

    trend, season = trend_and_season(at, at % 4, value, 1600)
    assert season.sum() == pytest.approx(0, abs=1e-9)
    for _ in range(200):
        push = dice.normal(size=4) * 1e-3
        assert cost(trend + dice.normal(size=30) * 1e-3, season + push - push.mean()) > cost(trend, season)
    moved = trend_and_season(at, at % 4, value + 1e6, 1600)
    assert moved[0] - 1e6 == pytest.approx(trend, abs=1e-6) and moved[1] == pytest.approx(season, abs=1e-6)


def test_too_few_quarters_have_no_unique_split():
    assert trend_and_season(np.arange(3), np.arange(3), np.ones(3), 1600) is None
    assert trend_and_season(np.arange(9), np.arange(9) % 4, np.full(9, np.nan), 1600) is None


def test_published_series_are_split_whole(spark, root):
    rows = seasonally_adjusted_series(spark, root).toPandas()
    assert len(rows) == 6 * 47 * 5 and rows["trend"].notna().all()
    known = rows.dropna(subset="value")
    assert (known["adjusted"] + known["seasonal"]).to_numpy() == pytest.approx(known["value"].to_numpy())


def test_the_area_model_finds_the_likeliest_spread():
    dice = np.random.default_rng(5)
    x, variance = dice.random(4000), dice.uniform(0.001, 0.02, 4000)
    direct = 0.3 + 0.4 * x + dice.normal(size=4000) * (0.004 + variance) ** 0.5
    assert area_level_fit(direct, variance, x) == pytest.approx((0.3, 0.4, 0.004), abs=0.03)
    some = slice(0, 20)
    a, b, spread = area_level_fit(direct[some], variance[some], x[some])

    def likelihood(a, b, spread):
        total = spread + variance[some]
        return -0.5 * (np.log(total) + (direct[some] - a - b * x[some]) ** 2 / total).sum()

    best = likelihood(a, b, spread)
    for _ in range(2000):
        da, db, ds = dice.normal(size=3) * dice.choice([1e-1, 1e-2, 1e-3])
        assert likelihood(a + da, b + db, abs(spread + ds)) <= best + 1e-12
    assert area_level_fit(direct[:1], variance[:1], x[:1]) is None


@pytest.mark.parametrize("folder", ["root", "odd_root"])
def test_precise_states_keep_their_own_rate(spark, folder, request):
    rows = small_area_card_rates(spark, request.getfixturevalue(folder)).toPandas().dropna()
    between = (rows["estimate"] - rows["fitted"]) * (rows["direct"] - rows["estimate"])
    assert len(rows) and (between[rows["direct_se"] >= 0.001] >= -1e-12).all()
