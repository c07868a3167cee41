"""Seasons and ages at the edge of what can be scored."""

from pyspark.sql import functions as F

from courtrate.functions.stats import deviation, standardize
from courtrate.operators.ratings import aging_curve_fit


def test_a_constant_rate_has_no_score(spark):
    rates = spark.range(331).select(F.lit(0.450).alias("rate"), (F.col("id") % 17 + 1.0).alias("tries")).repartition(7)
    mean = rates.agg(F.avg("rate").alias("mean"))
    impacts = rates.join(F.broadcast(mean)).select((deviation(F.col("rate"), F.col("mean")) * F.col("tries")).alias("x"))
    moments = impacts.agg(F.avg("x").alias("m"), F.stddev_samp("x").alias("sd"))
    scores = moments.select(standardize(F.lit(0.0), F.col("m"), F.col("sd")).alias("z"))
    assert scores.first().z is None


def test_an_absurd_age_does_not_stop_the_aging_curve(spark):
    rows = [("A", age, 1 + 0.5 * age - 0.01 * age * age) for age in (20, 24, 27, 31, 38)]
    fit = aging_curve_fit(spark.createDataFrame(rows, "league string, age int, nTOT double")).first()
    assert abs(fit.a - 1) < 1e-6 and abs(fit.b - 0.5) < 1e-7 and abs(fit.peak_age - 25) < 1e-6
    odd = spark.createDataFrame([*rows, ("A", 99999, 0.0)], "league string, age int, nTOT double")
    assert aging_curve_fit(odd).first().n == 6
