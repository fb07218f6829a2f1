"""Demand rules: relative change, alert type and alert text.

The rules are evaluated in order and the first match wins:

1. RESTOCK when the prediction is above the stock threshold (default 500);
2. SPIKE when the baseline is above ``min_base`` (default 10) and the
   relative change is above ``change`` (default 0.30);
3. DROP when the baseline is above ``min_base`` and the change is below
   ``-change``;
4. NORMAL otherwise, including a missing prediction.

The change is always computed as ``(pred - base) / base``; the algebraically
equal ``pred > base * 1.3`` gives different answers at the boundary in
floating point (14.3 against 11 is a SPIKE because the ratio is
0.30000000000000004).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RESTOCK_THRESHOLD = 500.0
MIN_BASELINE = 10.0
CHANGE_THRESHOLD = 0.30


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def relative_change(pred, base) -> Column:
    """(pred - base) / base; null for a zero or missing baseline, never an error."""
    pred, base = _col(pred), _col(base)
    return F.try_divide(pred - base, base)


def classify_demand(pred, base, change=None, restock: float = RESTOCK_THRESHOLD,
                    min_base: float = MIN_BASELINE,
                    change_threshold: float = CHANGE_THRESHOLD) -> Column:
    """RESTOCK / SPIKE / DROP / NORMAL for one prediction against its baseline."""
    pred, base = _col(pred), _col(base)
    change = relative_change(pred, base) if change is None else _col(change)
    return (F.when(pred > F.lit(restock), F.lit("RESTOCK"))
             .when((base > F.lit(min_base)) & (change > F.lit(change_threshold)), F.lit("SPIKE"))
             .when((base > F.lit(min_base)) & (change < F.lit(-change_threshold)), F.lit("DROP"))
             .otherwise(F.lit("NORMAL")))


def one_decimal_text(x) -> Column:
    """A number as text with exactly one decimal digit and no exponent.

    The value is rounded half away from zero on its shortest decimal form,
    which is how a double converts to a decimal in Spark.
    """
    return _col(x).try_cast("decimal(38,1)").cast("string")


def alert_message(kind, pred, change) -> Column:
    """The alert text for a RESTOCK, SPIKE or DROP row; null for NORMAL."""
    kind, pred, change = _col(kind), _col(pred), _col(change)
    pct = one_decimal_text(change * F.lit(100.0))
    return (F.when(kind == "RESTOCK", F.concat(F.lit("High demand predicted ("),
                                               one_decimal_text(pred),
                                               F.lit("). Check stock levels.")))
             .when(kind == "SPIKE", F.concat(F.lit("Demand Spike: "), pct,
                                             F.lit("% increase expected.")))
             .when(kind == "DROP", F.concat(F.lit("Demand Drop: "), pct,
                                            F.lit("% decrease expected."))))


def surge_message(total) -> Column:
    """Text of a real-time surge alert for a window total."""
    return F.concat(F.lit("Real-time surge! "), _col(total).cast("string"),
                    F.lit(" items sold in last minute."))
