"""Estimate a disk's expected cost from its speed and manufacturer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, log, regr_sxx, regr_sxy, try_divide

from stowbook.plans.scratch import materialize


def expected_prices(disks: DataFrame) -> DataFrame:
    """Fit ``ln(cost) = slope * ln(speed) + per-company intercept`` by least squares.

    The solution is closed-form: the slope is the pooled within-company covariance divided by the
    pooled variance, so one aggregation handles any number of companies. If speed does not vary
    within any company, the slope is undetermined and defaults to 0. A ``price_ratio`` above 1
    indicates an overpriced disk.
    """
    x, y = log("speed"), log("cost_per_byte")
    company_stats = materialize(
        disks.groupBy("company").agg(
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            regr_sxx(y, x).alias("sxx"),
            regr_sxy(y, x).alias("sxy"),
        )
    )
    slope = company_stats.agg(try_divide(F.sum("sxy"), F.sum("sxx"))).first()[0] or 0.0
    expected_cost = exp(col("mean_y") + slope * (x - col("mean_x")))
    return disks.join(company_stats, "company").select(
        "disk_id",
        "cost_per_byte",
        expected_cost.alias("expected_cost"),
        (col("cost_per_byte") / expected_cost).alias("price_ratio"),
    )
