"""Reports over rated rows: leaders, ranks, team strength, profiles and grids."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtrate.operators.ordered import rank_in_groups, running_in_order
from courtrate.plans.joins import join_small
from courtrate.schema import BASKETBALL_CATEGORIES, SEASON_KEYS

SEASON = list(SEASON_KEYS)


def top_ranked(df: DataFrame, groups, value: str, k: int) -> DataFrame:
    """Rows whose ``rank = 1 + rows of the group with a strictly larger value`` is <= k.

    Ties are kept.  The ``rank() <= k`` filter lets Spark insert a partial
    group limit before the shuffle, so each input partition sends at most k
    rows (plus ties) per group and a large group never reaches one task whole.
    """
    w = Window.partitionBy(*groups).orderBy(F.col(value).desc())
    ranked = df.filter(F.col(value).isNotNull()).withColumn("rank", F.rank().over(w))
    return ranked.filter(F.col("rank") <= k)


def season_leaders(rated: DataFrame, k: int = 10) -> DataFrame:
    top = top_ranked(rated, SEASON, "nTOT", k)
    return top.select("league", "year", F.col("rank").cast("int"), "line_id", "name", "team", "nTOT", "zTOT")


def category_scores(rated: DataFrame, categories=BASKETBALL_CATEGORIES, ids=("line_id", "league", "year", "name")) -> DataFrame:
    """One row per (rated row, category) with the category's normalised score as ``value``."""
    return rated.unpivot(list(ids), [c.n for c in categories], "_col", "value").withColumn(
        "category", F.substring(F.col("_col"), 2, 1 << 16)
    ).drop("_col")


def category_leaders(rated: DataFrame, categories=BASKETBALL_CATEGORIES, k: int = 5) -> DataFrame:
    top = top_ranked(category_scores(rated, categories), SEASON + ["category"], "value", k)
    return top.select("league", "year", "category", F.col("rank").cast("int"), "line_id", "name", "value")


def season_percentile_rank(rated: DataFrame) -> DataFrame:
    """``(r - 1) / (n - 1)`` with r = 1 + rows of the season with a smaller nTOT; 0 when n = 1."""
    rows = rated.filter(F.col("nTOT").isNotNull()).select("line_id", "league", "year", "nTOT")
    ranked = rank_in_groups(rows, SEASON, "nTOT")
    pct = F.when(F.col("_n") == 1, F.lit(0.0)).otherwise(F.col("_smaller") / (F.col("_n") - 1))
    return ranked.select("line_id", "league", "year", "nTOT", pct.alias("pct_rank"))


def career_summary(rated: DataFrame) -> DataFrame:
    best = F.max(F.when(F.col("nTOT").isNotNull(), F.struct(F.col("nTOT"), (-F.col("year")).alias("ny"))))
    agg = rated.groupBy("league", "name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("year").cast("int").alias("seasons"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        best.alias("_best"),
        F.avg("nTOT").alias("mean_nTOT"),
        F.sum("zTOT").alias("sum_zTOT"),
    )
    return agg.select(
        "league", "name", "rows", "seasons", "first_year", "last_year",
        F.col("_best.nTOT").alias("best_nTOT"),
        (-F.col("_best.ny")).alias("best_year"),
        "mean_nTOT", "sum_zTOT",
    )


def breakout_seasons(deltas: DataFrame) -> DataFrame:
    """Rows whose deltaN equals the season's largest deltaN (all ties kept)."""
    d = deltas.filter(F.col("deltaN").isNotNull())
    best = d.groupBy(*SEASON).agg(F.max("deltaN").alias("_max"))
    joined = join_small(d, best, SEASON)
    return joined.filter(F.col("deltaN") == F.col("_max")).select(
        "league", "year", "line_id", "name", "deltaN", "nTOT"
    )


def team_season_strength(rated: DataFrame) -> DataFrame:
    best = F.min(F.when(F.col("nTOT").isNotNull(), F.struct((-F.col("nTOT")).alias("k"), F.col("name"))))
    return (
        rated.filter(F.col("team") != F.lit("TOT"))
        .groupBy("league", "year", "team")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("name").alias("players"),
            F.sum("nTOT").alias("sum_nTOT"),
            F.avg("nTOT").alias("mean_nTOT"),
            best.alias("_best"),
        )
        .select("league", "year", "team", "rows", "players", "sum_nTOT", "mean_nTOT", F.col("_best.name").alias("best_name"))
    )


def league_parity(strength: DataFrame) -> DataFrame:
    return (
        strength.filter(F.col("mean_nTOT").isNotNull())
        .groupBy(*SEASON)
        .agg(
            F.count(F.lit(1)).alias("teams"),
            F.stddev_samp("mean_nTOT").alias("parity_stddev"),
            (F.max("mean_nTOT") - F.min("mean_nTOT")).alias("spread"),
        )
    )


def position_profiles(rated: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    return rated.groupBy("league", "year", "position").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.avg(c.n).alias(f"mean_{c.n}") for c in categories],
        F.avg("nTOT").alias("mean_nTOT"),
    )


def category_correlations(rated: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Pearson correlation of every pair of category z-scores, per league.

    All 36 pairs are aggregated in one grouped pass, then unpivoted to rows.
    Zero variance gives NULL, and rounding cannot push a value outside [-1, 1].
    """
    pairs = [(a, b) for i, a in enumerate(categories) for b in categories[i + 1:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        both = F.col(a.z).isNotNull() & F.col(b.z).isNotNull()
        aggs += [F.count(F.when(both, 1)).alias(f"n{i}"), F.corr(a.z, b.z).alias(f"c{i}")]
    wide = rated.groupBy("league").agg(*aggs)
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(a.name).alias("cat_a"), F.lit(b.name).alias("cat_b"),
                    F.col(f"n{i}").alias("n"), F.col(f"c{i}").alias("corr"),
                )
                for i, (a, b) in enumerate(pairs)
            ]
        )
    )
    long = wide.select("league", rows.alias("p")).select("league", "p.*")
    clean = F.when(F.isnan("corr") | (F.col("n") < 2), F.lit(None)).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("corr")))
    )
    return long.select("league", "cat_a", "cat_b", "n", clean.cast("double").alias("corr"))


def aging_curve_fit(rated: DataFrame) -> DataFrame:
    """Least-squares quadratic ``nTOT ~ a + b*age + c*age^2`` per league.

    One grouped pass collects power sums of the age, counted from a typical one
    to keep them small, and the rating moments. The 3x3 normal equations are then
    solved in closed form (Cramer's rule) per league.
    """
    typical = 27.0
    rows = rated.filter(F.col("nTOT").isNotNull() & (F.col("age") >= 1))
    x = F.col("age").cast("double") - typical
    y = F.col("nTOT")
    s = rows.groupBy("league").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("age").alias("ages"),
        F.sum(x).alias("s1"), F.sum(x * x).alias("s2"), F.sum(x * x * x).alias("s3"), F.sum(x * x * x * x).alias("s4"),
        F.sum(y).alias("t0"), F.sum(y * x).alias("t1"), F.sum(y * x * x).alias("t2"),
    )
    n, s1, s2, s3, s4 = [F.col(c).cast("double") for c in ("n", "s1", "s2", "s3", "s4")]
    t0, t1, t2 = F.col("t0"), F.col("t1"), F.col("t2")

    def det(a11, a12, a13, a21, a22, a23, a31, a32, a33):
        return a11 * (a22 * a33 - a23 * a32) - a12 * (a21 * a33 - a23 * a31) + a13 * (a21 * a32 - a22 * a31)

    d = det(n, s1, s2, s1, s2, s3, s2, s3, s4)
    da = det(t0, s1, s2, t1, s2, s3, t2, s3, s4)
    db = det(n, t0, s2, s1, t1, s3, s2, t2, s4)
    dc = det(n, s1, t0, s1, s2, t1, s2, s3, t2)
    ok = F.col("ages") >= 3
    out = s.select(
        "league", "n",
        F.when(ok, F.try_divide(da, d)).alias("a"),
        F.when(ok, F.try_divide(db, d)).alias("b"),
        F.when(ok, F.try_divide(dc, d)).alias("c"),
    ).select(
        "league", "n",
        (F.col("a") - F.col("b") * typical + F.col("c") * typical**2).alias("a"),
        (F.col("b") - F.col("c") * 2 * typical).alias("b"),
        "c",
    )
    return out.withColumn(
        "peak_age", F.when(F.col("c") < 0, F.try_divide(-F.col("b"), F.col("c") * 2))
    )


def debut_cohort_curves(rated: DataFrame) -> DataFrame:
    debut = rated.groupBy("league", "name").agg(F.min("year").alias("debut_year"))
    joined = join_small(rated.select("league", "name", "experience", "nTOT"), debut, ["league", "name"])
    return joined.groupBy("league", "debut_year", "experience").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("name").alias("players"),
        F.avg("nTOT").alias("mean_nTOT"),
    )


def rating_rollup(rated: DataFrame) -> DataFrame:
    g = rated.rollup("league", "year").agg(
        F.grouping_id().alias("_g"),
        F.count(F.lit(1)).alias("rows"),
        F.count("nTOT").alias("rated"),
        F.avg("nTOT").alias("mean_nTOT"),
        F.max("nTOT").alias("max_nTOT"),
    )
    level = F.when(F.col("_g") == 0, "season").when(F.col("_g") == 1, "league").otherwise("all")
    return g.select(level.alias("level"), "league", "year", "rows", "rated", "mean_nTOT", "max_nTOT")


def rating_histogram(rated: DataFrame, width: float = 0.5) -> DataFrame:
    binned = rated.filter(F.col("nTOT").isNotNull()).withColumn(
        "bin_low", F.floor(F.col("nTOT") / width).cast("double") * width
    )
    return binned.groupBy("league", "bin_low").agg(F.count(F.lit(1)).alias("rows"))


def age_experience_grid(rated: DataFrame) -> DataFrame:
    g = rated.groupingSets(
        [["league", "age", "experience"], ["league", "age"], ["league", "experience"], ["league"]],
        "league", "age", "experience",
    ).agg(F.grouping_id().alias("_g"), F.count(F.lit(1)).alias("rows"), F.avg("nTOT").alias("mean_nTOT"))
    name = (
        F.when(F.col("_g") == 0, "age_exp").when(F.col("_g") == 1, "age")
        .when(F.col("_g") == 2, "exp").otherwise("all")
    )
    return g.select("league", name.alias("grouping_set"), "age", "experience", "rows", "mean_nTOT")


def career_rating_pivot(rated: DataFrame, max_experience: int = 9) -> DataFrame:
    ks = list(range(max_experience + 1))
    wide = rated.groupBy("league", "name").pivot("experience", ks).agg(F.avg("nTOT"))
    return wide.select("league", "name", *[F.col(str(k)).alias(f"exp_{k}") for k in ks])


def outlier_stat_lines(rated: DataFrame, categories=BASKETBALL_CATEGORIES, threshold: float = 4.0) -> DataFrame:
    absz = [F.abs(F.col(c.z)) for c in categories]
    m = F.greatest(*absz)
    first = F.coalesce(*[F.when(a == F.col("_m"), F.lit(c.name)) for a, c in zip(absz, categories)])
    return (
        rated.withColumn("_m", m)
        .filter(F.col("_m") >= threshold)
        .select("line_id", "league", "year", "name", first.alias("category"), F.col("_m").alias("max_abs_z"))
    )


def era_category_availability(scored: DataFrame, categories=BASKETBALL_CATEGORIES) -> DataFrame:
    """Per season and category: rows, rows with a non-zero input, whether any z is defined."""
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(categories):
        aggs += [
            F.count(F.when(F.col(c.stat) != 0, 1)).alias(f"nz{i}"),
            F.max(F.col(c.z).isNotNull()).alias(f"d{i}"),
        ]
    wide = scored.groupBy(*SEASON).agg(*aggs)
    per_cat = F.explode(
        F.array(
            *[
                F.struct(F.lit(c.name).alias("category"), F.col(f"nz{i}").alias("nonzero_rows"), F.col(f"d{i}").alias("defined"))
                for i, c in enumerate(categories)
            ]
        )
    )
    return wide.select(*SEASON, "rows", per_cat.alias("c")).select(
        *SEASON, "c.category", "rows", "c.nonzero_rows", "c.defined"
    )


def career_running_metrics(rated: DataFrame) -> DataFrame:
    """Per career row: its position, a 3-row moving average of nTOT and a running sum of zTOT."""
    from courtrate.operators.careers import CAREER_SEASON, SEASON_ORDER

    cols = ["line_id", "league", "name", "year", "experience", "team", "zTOT", "nTOT"]
    out = running_in_order(rated.select(*cols), ["league", "name"], CAREER_SEASON, SEASON_ORDER, "zTOT", "nTOT")
    return out.select(
        "line_id", "league", "name", "year",
        F.col("_row").alias("career_row"), F.col("_rolling").alias("rolling_nTOT_3"), F.col("_running").alias("running_zTOT"),
    )
