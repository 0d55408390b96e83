"""Fare and trip models.

``fare_linear_fit`` is an exact least-squares fit per borough from
sufficient statistics: one aggregation collects centred sums of squares and
cross-products per group (two passes: means, then centred sums, both with
partial aggregation), and the 2x2 normal equations are solved in column
arithmetic.  No group is ever gathered in one place.

The predictive models use Spark ML estimators, which train with distributed
passes over the data; their results are reported on held-out trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fits whose normal equations are this close to singular are not unique.
SINGULAR_TOLERANCE = 1e-12
MIN_FIT_TRIPS = 3


def fare_linear_fit(df: DataFrame) -> DataFrame:
    """Per pickup borough: fare ~ intercept + per_mile * distance + per_minute * duration.

    Boroughs with fewer than 3 trips, or whose fit is not unique (collinear
    or constant regressors), are left out.  r2 = 1 - RSS / TSS.
    """
    keyed = df.where(F.col("pickup_borough").isNotNull()).select(
        "pickup_borough",
        F.col("fare_amount").alias("y"),
        F.col("trip_distance").alias("x1"),
        F.col("trip_duration_min").alias("x2"),
    )
    # Moments about the means come from one pass that merges partial results.
    spread = lambda a, b: (F.count("*") * (F.var_pop(a) if a == b else F.covar_pop(a, b)))
    sums = keyed.groupBy("pickup_borough").agg(
        F.count("*").alias("n"), F.avg("y").alias("my"), F.avg("x1").alias("m1"), F.avg("x2").alias("m2"),
        spread("x1", "x1").alias("s11"),
        spread("x2", "x2").alias("s22"),
        spread("x1", "x2").alias("s12"),
        spread("x1", "y").alias("s1y"),
        spread("x2", "y").alias("s2y"),
        spread("y", "y").alias("syy"),
    )
    det = F.col("s11") * F.col("s22") - F.col("s12") * F.col("s12")
    scale = F.col("s11") * F.col("s22")
    b1 = (F.col("s1y") * F.col("s22") - F.col("s2y") * F.col("s12")) / det
    b2 = (F.col("s2y") * F.col("s11") - F.col("s1y") * F.col("s12")) / det
    solved = sums.where(
        (F.col("n") >= MIN_FIT_TRIPS) & (scale > 0) & (det > F.lit(SINGULAR_TOLERANCE) * scale)
    ).select("pickup_borough", "n", "my", "m1", "m2", "s1y", "s2y", "syy", b1.alias("b1"), b2.alias("b2"))
    rss = F.col("syy") - F.col("b1") * F.col("s1y") - F.col("b2") * F.col("s2y")
    return solved.select(
        "pickup_borough",
        "n",
        (F.col("my") - F.col("b1") * F.col("m1") - F.col("b2") * F.col("m2")).alias("intercept"),
        F.col("b1").alias("per_mile"),
        F.col("b2").alias("per_minute"),
        F.when(F.col("syy") > 0, 1 - rss / F.col("syy")).alias("r2"),
    )
