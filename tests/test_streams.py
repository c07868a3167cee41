"""Streaming jobs fed the test tables in several arrival batches, the oldest deliveries last."""

import pytest

import frames
import landing
from courtrate.plans import core, streams
from courtrate.streaming import incremental, ingest, monitors


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory):
    target = str(tmp_path_factory.mktemp("landing"))
    landing.split_landing(frames.data_dir("odd"), target, batches=3)
    return target


def test_ingest_matches_batch_cleaning(spark, landing_dir):
    result = ingest.ingest_season_stream(spark, landing_dir, max_files_per_trigger=1)
    frames.assert_same(result, frames.duck_result(core.CLEAN_SEASON_FILES_SQL, landing_dir), key=["line_id"])


def test_ingest_rerun_changes_nothing(spark, landing_dir):
    first = ingest.ingest_season_stream(spark, landing_dir, max_files_per_trigger=1).count()
    again = ingest.ingest_season_stream(spark, landing_dir, max_files_per_trigger=1).count()
    assert first == again


def test_daily_volume_counts_late_deliveries(spark, landing_dir):
    result = monitors.delivery_volume_daily(spark, landing_dir, max_files_per_trigger=1)
    frames.assert_same(result, frames.duck_result(streams.DELIVERY_VOLUME_DAILY_SQL, landing_dir), key=["window_start"])


def test_hourly_reject_rate(spark, landing_dir):
    result = monitors.reject_rate_hourly(spark, landing_dir, max_files_per_trigger=1)
    frames.assert_same(result, frames.duck_result(streams.REJECT_RATE_HOURLY_SQL, landing_dir),
                       key=["league", "window_start"])


def test_incremental_rating_and_trends(spark, landing_dir):
    rated = incremental.incremental_rating_refresh(spark, landing_dir, max_files_per_trigger=1)
    frames.assert_same(rated, frames.duck_result(core.RATE_PLAYER_SEASONS_SQL, landing_dir), key=["line_id"])
    trends = incremental.incremental_career_refresh(spark, landing_dir, max_files_per_trigger=1)
    frames.assert_same(trends, frames.duck_result(core.CAREER_TRENDS_SQL, landing_dir),
                       key=["league", "axis", "ageOrExp"])
