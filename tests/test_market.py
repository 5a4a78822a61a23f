"""Asking-price jobs against independent computations with pandas and numpy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tafelwerk.plans.listings import AGE_CLASSES, current_listings
from tafelwerk.plans.market import dealer_price_check, listing_price_regression
from tafelwerk.plans.uploads import load_listing_uploads


def test_price_regression_matches_least_squares(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data_dir = f"{data_root}/{folder}"
        cars = current_listings(spark, data_dir).select("fuel", "price", "age", "mileage_k", "hp").toPandas()
        cars = cars[(cars["price"] > 0) & cars["hp"].notna() & cars["age"].notna()].astype(
            {c: float for c in ("price", "age", "mileage_k", "hp")})
        got = {r["fuel"]: r for r in listing_price_regression(spark, data_dir).collect()}
        groups = dict(list(cars.groupby(cars["fuel"].fillna("?"))))
        assert {f or "?" for f in got} == set(groups)
        for fuel, g in groups.items():
            row = got[None if fuel == "?" else fuel]
            q1, q3 = np.quantile(g["price"], [0.25, 0.75])
            kept = g[g["price"].between(q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))]
            assert (row["n"], row["n_outliers"]) == (len(kept), len(g) - len(kept))
            x = np.column_stack([np.ones(len(kept)), kept[["age", "mileage_k", "hp"]]])
            if np.linalg.matrix_rank(x) < 4:
                assert row["b_age"] is None and row["intercept"] is None and row["r2"] is None
                continue
            b = np.linalg.lstsq(x, kept["price"], rcond=None)[0]
            assert [row[c] for c in ("intercept", "b_age", "b_mileage", "b_hp")] == pytest.approx(b, rel=1e-6)
            if len(kept) > 4:
                rmse = np.sqrt(np.mean((kept["price"] - x @ b) ** 2))
                assert row["rmse"] == pytest.approx(rmse, rel=1e-6)
                assert row["r2"] == pytest.approx(1 - rmse ** 2 / np.var(kept["price"]), rel=1e-6)


def test_dealer_prices_match_grouped_medians(spark, data_root):
    data_dir = f"{data_root}/sf0.01"

    def medians(df):
        cars = df.select("brand", "price", "age").toPandas()
        cars["brand"] = cars["brand"].str.strip().str.lower()
        cars["age_class"] = None
        for name, low, high in AGE_CLASSES:
            cars.loc[cars["age"].between(low, high), "age_class"] = name
        cars = cars[(cars["price"] > 0) & cars["brand"].notna() & cars["age_class"].notna()]
        return cars.groupby(["brand", "age_class"])["price"].agg(["size", "median"])

    want = medians(load_listing_uploads(spark, data_dir)).join(
        medians(current_listings(spark, data_dir)), how="outer", lsuffix="_d", rsuffix="_l")
    got = dealer_price_check(spark, data_dir).toPandas().set_index(["brand", "age_class"]).sort_index()
    assert list(got.index) == list(want.sort_index().index)
    want = want.sort_index()
    assert (got["dealer_n"] == want["size_d"].fillna(0)).all()
    assert (got["listing_n"] == want["size_l"].fillna(0)).all()
    gap = 100 * (want["median_d"] - want["median_l"]) / want["median_l"]
    pd.testing.assert_series_equal(got["gap_pct"].astype(float), gap.astype(float), check_names=False)
