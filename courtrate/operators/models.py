"""Models over rated rows, trained and applied with Spark ML.

All three fit on distributed DataFrames: k-means archetypes of the nine
normalised category scores, a frontcourt/backcourt classifier from per-game
numbers, and a next-season rating regression from a player's seasons so far.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtrate.plans.joins import keep
from courtrate.schema import BASKETBALL_CATEGORIES, DOUBLE_FIELDS


def player_archetype_clusters(rated: DataFrame, k: int = 6, seed: int = 7, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Assign every fully scored row to one of ``k`` archetypes of its nine normalised scores.

    Output: the row's keys, its ``archetype``, the distance to that archetype's
    centre, and the centre's coordinates, so a reader can see what each
    archetype stands for.
    """
    ns = [c.n for c in categories]
    rows = rated.filter(F.greatest(*[F.col(c).isNull() for c in ns]) == F.lit(False))
    # Kept, so that clustering and assignment don't each score all rows again and fetch all season statistics.
    rows = keep(rows.select("line_id", "league", "year", "name", *ns))
    data = VectorAssembler(inputCols=ns, outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="archetype", maxIter=40).fit(data)
    centers = model.clusterCenters()
    assigned = model.transform(data)
    spark = rated.sparkSession
    center_rows = spark.createDataFrame(
        [(i, *[float(v) for v in c]) for i, c in enumerate(centers)],
        ["archetype"] + [f"center_{c}" for c in ns],
    )
    out = assigned.join(F.broadcast(center_rows), "archetype")
    dist = F.sqrt(sum((F.col(c) - F.col(f"center_{c}")) ** 2 for c in ns))
    return out.select(
        "line_id", "league", "year", "name", F.col("archetype").cast("int"), dist.alias("distance"),
        *[f"center_{c}" for c in ns],
    )


FRONTCOURT = ("PF", "C")
BASIC_POSITIONS = ("PG", "SG", "SF", "PF", "C")


def position_classifier(parsed: DataFrame, last_train_year: int = 2015) -> DataFrame:
    """Tell frontcourt from backcourt players from per-game numbers.

    Logistic regression on standardised MP and FG..PTS, trained on seasons up
    to ``last_train_year`` and applied to every later row.
    """
    rows = parsed.filter(F.col("position").isin(*BASIC_POSITIONS)).withColumn(
        "label", F.col("position").isin(*FRONTCOURT).cast("double")
    )
    features = list(DOUBLE_FIELDS)
    assembled = VectorAssembler(inputCols=features, outputCol="raw").transform(rows)
    train = assembled.filter(F.col("year") <= last_train_year)
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(train)
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001).fit(
        scaler.transform(train)
    )
    test = scaler.transform(assembled.filter(F.col("year") > last_train_year))
    scored = model.transform(test)
    return scored.select(
        "line_id", "league", "year",
        (F.col("label") == 1.0).alias("actual_frontcourt"),
        (F.col("prediction") == 1.0).alias("predicted_frontcourt"),
        vector_to_array("probability")[1].alias("probability"),
    )


def season_pairs(rated: DataFrame) -> DataFrame:
    """Consecutive-season pairs of a player with features from seasons up to the first one.

    A pair is (league, name) with exactly one rated row in year y and one in
    y + 1, both with a total.  Features: the y row's total and category
    scores, age and experience, and the player's rating history through y
    (mean total, seasons, rows), built with a window over the player's
    per-year summaries, so nothing after y leaks in.
    """
    per_year = rated.groupBy("league", "name", "year").agg(
        F.count(F.lit(1)).alias("rows_in_year"),
        F.sum("nTOT").alias("sum_n"),
        F.count("nTOT").alias("cnt_n"),
        F.min("age").alias("youngest"),
        F.max_by(F.struct("line_id", "nTOT", "zTOT", "age"), "line_id").alias("only"),
    )
    w = Window.partitionBy("league", "name").orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    hist = per_year.select(
        "league", "name", "year", "rows_in_year", "only",
        (F.col("only.age") - F.min("youngest").over(w)).alias("experience"),
        (F.sum("sum_n").over(w) / F.sum("cnt_n").over(w)).alias("career_mean_n"),
        F.count(F.lit(1)).over(w).alias("seasons_so_far"),
        F.sum("rows_in_year").over(w).alias("rows_so_far"),
    )
    prev = hist.filter((F.col("rows_in_year") == 1) & F.col("only.nTOT").isNotNull())
    nxt = prev.select(
        "league", "name", (F.col("year") - 1).alias("year"),
        F.col("only.line_id").alias("next_line_id"), F.col("only.nTOT").alias("actual"),
    )
    pairs = prev.join(nxt, ["league", "name", "year"])
    return pairs.select(
        "league", "name", "year", "next_line_id", "actual",
        F.col("only.nTOT").alias("previous"),
        F.col("only.zTOT").alias("previous_z"),
        F.col("only.age").cast("double").alias("age"),
        F.col("experience").cast("double").alias("experience"),
        "career_mean_n",
        F.col("seasons_so_far").cast("double").alias("seasons_so_far"),
        F.col("rows_so_far").cast("double").alias("rows_so_far"),
    )


def next_season_rating_model(rated: DataFrame, last_train_target_year: int = 2020) -> DataFrame:
    """Predict next-season nTOT by linear regression; compare with the same-as-last-season guess."""
    pairs = season_pairs(rated).withColumn("age2", F.col("age") * F.col("age"))
    pairs = pairs.withColumn("previous_z", F.coalesce(F.col("previous_z"), F.lit(0.0)))
    features = ["previous", "previous_z", "age", "age2", "experience", "career_mean_n", "seasons_so_far", "rows_so_far"]
    data = VectorAssembler(inputCols=features, outputCol="features").transform(pairs)
    train = data.filter(F.col("year") + 1 <= last_train_target_year)
    model = LinearRegression(featuresCol="features", labelCol="actual", regParam=0.01, elasticNetParam=0.0).fit(train)
    test = model.transform(data.filter(F.col("year") + 1 > last_train_target_year))
    return test.select(
        F.col("next_line_id").alias("line_id"), "league", "name", (F.col("year") + 1).alias("year"),
        "actual", "previous", F.col("prediction").alias("predicted"),
    )
