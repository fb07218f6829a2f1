"""Approximate jobs against exact answers, within their stated error bounds."""

import math

import numpy as np
import pytest

from shelfcast.plans import history
from shelfcast.plans import history_sql
from support import duck


@pytest.fixture(params=["small", "odd"])
def data_dir(request, sf_small, data_root):
    import os
    path = sf_small if request.param == "small" else os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("table copy missing")
    return path


def test_kpis_within_five_percent(spark, data_dir):
    got = history.approx_dashboard_kpis(spark, data_dir).first()
    exact = duck(history_sql.ALL_HISTORY_KPIS_SQL, data_dir).iloc[0]
    assert got["total_sales"] == pytest.approx(exact["total_sales"], rel=1e-9)
    for col in ("families", "stores"):
        assert abs(got[col] - exact[col]) <= 0.05 * exact[col]


def test_quantile_ranks_within_one_percent(spark, data_dir):
    got = {r["family"]: r for r in history.approx_sales_quantiles(spark, data_dir).collect()}
    sales = duck(f"WITH {history_sql.CURRENT_HISTORY_CTE} SELECT family, sales FROM current_history "
                 "WHERE sales IS NOT NULL AND NOT isnan(sales)", data_dir)
    for family, group in sales.groupby("family"):
        values = np.sort(group["sales"].to_numpy())
        n = len(values)
        assert got[family]["rows"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            positions = np.nonzero(values == got[family][col])[0] + 1
            target = math.ceil(q * n)
            assert positions.size and np.min(np.abs(positions - target)) <= 0.01 * n + 1e-9
