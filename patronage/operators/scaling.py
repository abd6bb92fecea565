"""Scaled customer features shared by every model.

Each feature is log-transformed (``ln(1 + x)``) and then z-scored with the
population standard deviation; a feature that is constant after the log
becomes 0. The means and deviations are one global aggregate (ten numbers),
so the scaled table is a single projection over the customers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Customer-table column -> scaled column name, in model order.
SCALED_NAMES = {
    "recency": "z_recency",
    "frequency": "z_frequency",
    "monetary": "z_monetary",
    "predicted_clv": "z_clv",
    "health_score": "z_health",
}
RFM_COLUMNS = ("recency", "frequency", "monetary")
ALL_COLUMNS = tuple(SCALED_NAMES)
RFM_SCALED = tuple(SCALED_NAMES[c] for c in RFM_COLUMNS)
ALL_SCALED = tuple(SCALED_NAMES.values())


def scaled_features(customers: DataFrame, columns: Sequence[str] = ALL_COLUMNS,
                    key: str = "customer_id", keep: Sequence[str] = ()) -> DataFrame:
    """``key``, the ``keep`` columns and one z column per feature in ``columns``."""
    logs = {c: F.log1p(F.col(c).cast("double")) for c in columns}
    stats = customers.agg(*[F.avg(e).alias(f"m_{c}") for c, e in logs.items()],
                          *[F.stddev_pop(e).alias(f"s_{c}") for c, e in logs.items()]).first()
    out = []
    for c, e in logs.items():
        mean, std = stats[f"m_{c}"], stats[f"s_{c}"]
        name = SCALED_NAMES.get(c, f"z_{c}")
        if mean is None or std is None or std <= 1e-12 * max(1.0, abs(mean)):
            out.append(F.lit(0.0).alias(name))
        else:
            out.append(((e - F.lit(float(mean))) / F.lit(float(std))).alias(name))
    return customers.select(key, *keep, *out)

