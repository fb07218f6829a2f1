"""Forecast and what-if models: invariants, and exact checks against brute force."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.models.demand_model import fit_linear
from shelfcast.models.series_forest import forest_predict
from shelfcast.plans import forecast, whatif
from shelfcast.schemas import WHATIF_REQUEST
from shelfcast.sources.history import load_current_history
from shelfcast.sources.tables import read_table


def test_forest_forecast_invariants(spark, sf_small):
    features, forecasts, alerts = forecast.run_forecast(spark, sf_small)
    rows = forecasts.collect()
    families = {r["family"] for r in features.select("family").distinct().collect()}
    last = features.agg(F.max("date")).first()[0]
    assert len(rows) == 3 * len(families) * 7
    assert {r["forecast_date"] for r in rows} == {last + dt.timedelta(days=k) for k in range(1, 8)}
    lo, hi = features.agg(F.min("sales"), F.max("sales")).first()
    assert all(lo - 1e-9 <= r["predicted_sales"] <= hi + 1e-9 for r in rows)
    by_day = {}
    for r in rows:
        by_day.setdefault((r["family"], r["forecast_date"]), set()).add(round(r["predicted_sales"], 9))
    assert all(len(v) == 1 for v in by_day.values())
    assert alerts.where(F.col("alert_type") == "NORMAL").count() == 0


def test_linear_forecast_matches_least_squares(spark, sf_small):
    features = forecast.features_for(spark, sf_small)
    got = {(r["store_nbr"], r["family"], r["forecast_date"]): r["predicted_sales"]
           for r in forecast.linear_forecast(spark, sf_small).collect()}
    train = features.toPandas()
    fams = sorted(train["family"].unique())

    def design(df):
        cols = [df[c].astype(float).to_numpy() for c in ("day_of_year", "day_of_week", "month",
                                                          "onpromotion")]
        ind = [(df["family"] == f).astype(float).to_numpy() for f in fams]
        return np.column_stack([np.ones(len(df))] + cols + ind)

    beta, *_ = np.linalg.lstsq(design(train), train["sales"].to_numpy(), rcond=None)
    grid = forecast.forecast_grid(spark, sf_small).toPandas()
    expected = design(grid) @ beta
    for (_, row), want in zip(grid.iterrows(), expected):
        have = got[(row["store_nbr"], row["family"], row["forecast_date"])]
        assert have == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_an_unseen_family_is_predicted_at_the_average_level(spark):
    # Sales made up for the test: three families whose levels differ by 100.
    rows = [(f, d, d % 7 + 1, 1, 0, level + d) for f, level in (("A", 300.0), ("B", 400.0), ("C", 500.0)) for d in range(1, 30)]
    columns = "family string, day_of_year int, day_of_week int, month int, onpromotion int, sales double"
    model = fit_linear(spark.createDataFrame(rows, columns))
    asked = spark.createDataFrame([(f, 16, 3, 1, 0, 0.0) for f in ("A", "C", "new", None)], columns)
    got = {r["family"]: r["predicted_sales"] for r in model.transform(asked).collect()}
    assert got == pytest.approx({"A": 316, "C": 516, "new": 416, None: 416})


def test_every_store_gets_its_own_forecast_with_the_store_as_a_feature(spark, sf_small):
    got = forecast.forecast_by_store_feature(spark, sf_small).collect()
    keys = {(r["store_nbr"], r["family"], r["forecast_date"]) for r in got}
    assert len(keys) == len(got) == len({k[0] for k in keys}) * len({k[1] for k in keys}) * 7
    values = {}
    for r in got:
        values.setdefault((r["family"], r["forecast_date"]), set()).add(r["predicted_sales"])
    assert any(len(v) > 1 for v in values.values())


def test_backtest_rows_and_finite_errors(spark, sf_small):
    out = {r["model"]: r for r in forecast.backtest_rmse(spark, sf_small).collect()}
    assert set(out) == {"forest", "linear"}
    assert out["forest"]["test_rows"] == out["linear"]["test_rows"] > 0
    assert all(math.isfinite(r["rmse"]) for r in out.values())


def _full_tree_predict(x, y, w, q):
    """A plainly written, fully grown weighted regression tree (for comparison)."""
    idx = np.nonzero(w > 0)[0]

    def grow(rows, point):
        wr, yr = w[rows], y[rows]
        mean = float((wr * yr).sum() / wr.sum())
        if rows.size < 2 or np.all(yr == yr[0]):
            return mean
        best = None
        for f in range(x.shape[1]):
            values = np.unique(x[rows, f])
            for a, b in zip(values[:-1], values[1:]):
                left = x[rows, f] <= (a + b) / 2
                wl, wr_ = wr[left].sum(), wr[~left].sum()
                score = (wr[left] * yr[left]).sum() ** 2 / wl + (wr[~left] * yr[~left]).sum() ** 2 / wr_
                if best is None or score > best[0]:
                    best = (score, f, (a + b) / 2)
        if best is None:
            return mean
        _, f, thr = best
        go = x[rows, f] <= thr
        return grow(rows[go], point) if point[f] <= thr else grow(rows[~go], point)

    return np.array([grow(idx, p) for p in q])


@pytest.mark.parametrize("seed", [7, 8, 9])
def test_series_forest_equals_full_trees(seed):
    rng = np.random.default_rng(seed)
    n = 60
    x = np.column_stack([rng.integers(1, 366, n), rng.integers(0, 7, n), rng.integers(0, 2, n)])
    y = rng.integers(0, 60, n).astype(float)
    q = np.array([[100, 2, 1], [100, 2, 0], [365, 6, 1], [1, 0, 0], [400, 9, 3], [0, 0, 0]])
    got = forest_predict(x, y, q, trees=5, seed=42)
    gen = np.random.default_rng(42)
    total = np.zeros(len(q))
    for _ in range(5):
        w = np.bincount(gen.integers(0, n, n), minlength=n).astype(float)
        total += _full_tree_predict(x, y, w, q)
    np.testing.assert_allclose(got, total / 5, rtol=1e-12)
    assert y.min() <= got.min() and got.max() <= y.max()


def _history_rows(n, store=1, family="DAIRY", promo=lambda i: i % 3 == 0):
    start = dt.date(2017, 1, 1)
    t0 = dt.datetime(2017, 9, 1, tzinfo=dt.timezone.utc)
    return [(1000 * store + i, (start + dt.timedelta(days=i)).isoformat(), store, family,
             float(10 + (i % 7) * 3 + (5 if promo(i) else 0)), 2 if promo(i) else 0, t0)
            for i in range(n)]


def test_what_if_eligibility_and_laws(spark, tmp_path):
    # A made-up history: store 1 with 11 rows, store 2 with 10, store 3 without promotions.
    rows = _history_rows(11, 1) + _history_rows(10, 2) + _history_rows(40, 3, promo=lambda i: False)
    raw = spark.createDataFrame(rows, "id long, date string, store_nbr int, family string, "
                                      "sales double, onpromotion int, ingested_at timestamp")
    asked = dt.datetime(2017, 9, 2, tzinfo=dt.timezone.utc)
    requests = spark.createDataFrame(
        [(1, 1, "DAIRY", dt.date(2017, 9, 15), True, asked),
         (2, 2, "DAIRY", dt.date(2017, 9, 15), True, asked),
         (3, 3, "DAIRY", dt.date(2017, 9, 15), None, asked),
         (4, 1, None, dt.date(2017, 9, 15), True, asked),
         (5, 1, "dairy", dt.date(2017, 9, 15), False, asked),
         (6, 1, "DAIRY", dt.date(2017, 9, 15), True, asked)], WHATIF_REQUEST)
    raw.write.parquet(str(tmp_path / "daily_sales.parquet"))
    requests.write.parquet(str(tmp_path / "whatif_requests.parquet"))
    d = str(tmp_path)
    elig = {r["request_id"]: (r["history_rows"], r["eligible"])
            for r in whatif.whatif_eligibility(spark, d).collect()}
    assert elig == {1: (11, True), 2: (10, False), 3: (40, True), 4: (0, False), 5: (0, False),
                    6: (11, True)}
    preds = {r["request_id"]: r["predicted_sales"] for r in whatif.what_if_forecasts(spark, d).collect()}
    assert preds[2] is None and preds[4] is None and preds[5] is None
    assert 10 <= preds[1] <= 33 and preds[1] == preds[6]
    uplift = {r["request_id"]: r for r in whatif.whatif_promo_uplift(spark, d).collect()}
    assert set(uplift) == {1, 3, 6}
    assert uplift[3]["uplift"] == 0.0
    assert preds[3] == uplift[3]["without_promo"]


def test_what_if_same_under_any_partitioning(spark, sf_small):
    train = whatif.training_rows(load_current_history(spark, sf_small))
    requests = whatif.with_history_rows(read_table(spark, sf_small, "whatif_requests"), train)
    a = {r["request_id"]: r["with_promo"] for r in whatif.score_requests(train, requests).collect()}
    b = {r["request_id"]: r["with_promo"] for r in
         whatif.score_requests(train.repartition(7), requests.repartition(3)).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_forecast_job_publishes_runs(spark, sf_small, tmp_path):
    from shelfcast.sources.store import read_latest_run
    fc_target, al_target = str(tmp_path / "forecasts"), str(tmp_path / "alerts")
    runs = forecast.forecast_job(spark, sf_small, fc_target, al_target,
                                 forecast.ALL_STORES, partition_by_date=True)
    assert runs["forecasts"] is not None
    stored_fc = read_latest_run(spark, fc_target)
    assert stored_fc.count() == forecast.forecast_all_series(spark, sf_small).count()
    run_folder = tmp_path / "forecasts" / f"run_id={runs['forecasts']}"
    assert any(p.name.startswith("forecast_date=") for p in run_folder.iterdir())
    if runs["alerts"] is not None:
        assert read_latest_run(spark, al_target).count() > 0


def test_forecast_is_repeatable(spark, sf_small):
    def run():
        return sorted((r["store_nbr"], r["family"], str(r["forecast_date"]), r["predicted_sales"])
                      for r in forecast.forecast_next_week(spark, sf_small).collect())
    assert run() == run()
