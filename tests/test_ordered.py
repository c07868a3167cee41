"""Ordered calculations equal pandas when one key, one group or one value holds most rows."""

import random

import pandas as pd

import frames
from courtrate.operators.ordered import previous_values, rank_in_groups, running_in_order


def known(value):
    return None if pd.isna(value) else float(value)


def uneven_rows(spark):
    """Invented rows: one key and one season of it hold most rows; some values are NULL."""
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        key = "hot" if i % 10 else (f"k{i % 7}" if i % 70 else None)
        season = 7 if i % 3 else rng.randint(0, 50)
        rows.append((key, season, i, None if i % 97 == 0 else rng.random(), None if i % 13 == 0 else float(i % 11)))
    pdf = pd.DataFrame(rows, columns=["key", "t", "id", "v", "s"]).sort_values(["key", "t", "id"])
    return spark.createDataFrame(rows, "key string, t int, id long, v double, s double"), pdf


def test_previous_values(spark):
    df, pdf = uneven_rows(spark)
    got = previous_values(df, ["key"], ["t"], ["id"], ["v"]).collect()
    groups = pdf.groupby("key", dropna=False)
    pdf["prev"], pdf["first"] = groups["v"].shift(1), groups.cumcount() == 0
    assert {r["id"]: (r["_prev_v"], r["_first"]) for r in got} == {r.id: (known(r.prev), r.first) for r in pdf.itertuples()}
    assert len(got) == len(pdf)


def test_previous_values_read_their_rows_once(spark, tmp_path):
    uneven_rows(spark)[0].write.parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows")
    plan = previous_values(df, ["key"], ["t"], ["id"], ["v"])._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("FileScan") == 1


def test_ranks_with_ties(spark):
    rng = random.Random(5)
    # Invented values: a third are equal, others nearly so, one is NaN.
    values = [(0.25, -0.0, rng.uniform(-9, 9), 0.25 + rng.random() / 1e5)[i % 4] for i in range(5000)]
    rows = [("big" if i % 5 else "small", i, v) for i, v in enumerate(values)] + [("big", 5000, float("nan"))]
    got = rank_in_groups(spark.createDataFrame(rows, "g string, id long, v double"), ["g"], "v").collect()
    pdf = pd.DataFrame(rows, columns=["g", "id", "v"]).fillna({"v": float("inf")})
    pdf["smaller"] = pdf.groupby("g")["v"].rank(method="min").astype(int) - 1
    pdf["n"] = pdf.groupby("g")["v"].transform("size")
    assert {r["id"]: (r["_smaller"], r["_n"]) for r in got} == {r.id: (r.smaller, r.n) for r in pdf.itertuples()}
    assert len(got) == len(rows)


def test_running_values(spark):
    df, pdf = uneven_rows(spark)
    got = {r["id"]: r for r in running_in_order(df, ["key"], ["t"], ["id"], "s", "v").collect()}
    groups = pdf.groupby("key", dropna=False)
    pdf["row"] = groups.cumcount() + 1
    pdf["run"] = groups["s"].transform(lambda x: x.expanding().sum())
    pdf["roll"] = groups["v"].transform(lambda x: x.rolling(3, min_periods=1).mean())
    assert len(got) == len(pdf)
    for r in pdf.itertuples():
        assert got[r.id]["_row"] == r.row
        assert frames.close(got[r.id]["_running"], known(r.run), rel=1e-9)
        assert frames.close(got[r.id]["_rolling"], known(r.roll), rel=1e-9)
