"""Least-squares trend line through a series, as drawn on a time chart.

The fit uses Spark's co-moment aggregates (``regr_sxx``, ``regr_sxy``,
``regr_syy``), which merge partial results across partitions and never divide
inside the aggregate, so a flat or single-point series gives NULL instead of an
arithmetic error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def linear_trend(series: DataFrame, x: str, y: str) -> DataFrame:
    """One row: points, slope, intercept and r_squared of y on x (with intercept).

    Points are rows with non-NULL x and y.  slope and intercept are NULL with fewer
    than two distinct x; r_squared is also NULL when y is constant.
    """
    yy, xx = F.col(y).cast("double"), F.col(x).cast("double")
    stats = series.agg(
        F.regr_count(yy, xx).alias("points"),
        F.regr_sxx(yy, xx).alias("sxx"),
        F.regr_sxy(yy, xx).alias("sxy"),
        F.regr_syy(yy, xx).alias("syy"),
        F.regr_avgx(yy, xx).alias("avgx"),
        F.regr_avgy(yy, xx).alias("avgy"),
    )
    slope = F.try_divide(F.col("sxy"), F.when(F.col("sxx") > 0, F.col("sxx")))
    return stats.select(
        F.col("points").cast("bigint").alias("points"),
        slope.alias("slope"),
        (F.col("avgy") - slope * F.col("avgx")).alias("intercept"),
        F.try_divide(F.col("sxy") * F.col("sxy"),
                     F.when((F.col("sxx") > 0) & (F.col("syy") > 0), F.col("sxx") * F.col("syy"))).alias("r_squared"),
    )
