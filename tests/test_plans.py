"""Physical plans: no Python in the rating path, broadcast season joins, pruned scans."""

import frames
import pytest
from courtrate.operators import careers, cleaning, ratings, scoring
from courtrate.plans import reports
from courtrate.plans.panel import Panel


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_broadcasts_season_tables_and_runs_no_python(spark):
    panel = Panel.of(spark, frames.data_dir("sf0.001"))
    plan = executed(scoring.score_seasons(panel.parsed, panel.categories))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_statistics_scan_reads_only_needed_columns(spark):
    panel = Panel.of(spark, frames.data_dir("sf0.001"))
    moments = scoring.season_moments(panel.parsed, panel.categories)
    plan = executed(moments)
    schema = plan.split("ReadSchema: struct<")[1].split("\n")[0]
    assert schema.startswith("league:string,year:int,FGP:double")
    for unused in ("name:", "team:", "position:", "MP:", "FGA:", "line_id:"):
        assert unused not in schema
    assert "partial_avg" in plan


def test_top_k_limits_groups_before_the_shuffle(spark):
    panel = Panel.of(spark, frames.data_dir("sf0.001"))
    plan = executed(ratings.season_leaders(panel.rated))
    assert "WindowGroupLimit" in plan


def test_trends_aggregate_partially(spark):
    panel = Panel.of(spark, frames.data_dir("sf0.001"))
    plan = executed(careers.trends(panel.deltas))
    assert "partial_" in plan


def test_lines_are_cleaned_without_regex_replacement(spark):
    panel = Panel.of(spark, frames.data_dir("sf0.001"))
    assert "regexp_replace" not in executed(cleaning.parse_lines(panel.staged))


def test_scores_are_read_without_moving_rows(spark):
    panel = Panel(spark, frames.data_dir("sf0.001"))
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = executed(panel.rated.select("league", "year", "nTOT"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert "SortMergeJoin" not in plan
    assert "min(age" not in plan


@pytest.mark.parametrize("report", [reports.league_parity, reports.category_leaders])
def test_reports_without_experience_skip_its_join(spark, report):
    assert "min(age" not in executed(report(spark, frames.data_dir("sf0.001")))
