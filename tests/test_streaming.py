"""Tests that streaming jobs match the batch result regardless of micro-batch boundaries and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from formcast import schemas
from formcast.operators.merge import row_source
from formcast.plans.workspace import Workspace
from formcast.sources.folder import Folder
from formcast.sources.published import KeyedTable
from formcast.sources.tables import read_table, stream_parquet
from formcast.streaming.feeds import RefreshMonitor, TeamResults
from formcast.streaming.logs import LogMerge, LogPageRows
from formcast.streaming.players import CurrentForm, SeasonPoints
from tests import odd_site
from tests.support import (
    make_arrow_table,
    assert_matches_reference_sql,
    make_df,
    read_rows,
)

JOBS = {
    "incremental_refresh": lambda folder, logs_df: LogMerge(
        Workspace(folder, initial_logs=logs_df)
    ),
    "stream_current_form": CurrentForm,
    "stream_season_points": lambda folder, _: SeasonPoints(folder),
    "stream_team_results": lambda folder, _: TeamResults(folder),
    "stream_refresh_monitor": lambda folder, _: RefreshMonitor(folder),
}


class LandingZone:
    """A landing directory of Parquet files, streamed one file per micro-batch."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self._path, self._schema = path, schema
        self.stream = stream_parquet(
            Folder(spark, str(path)), schema, files_per_increment=1
        )

    def deliver(self, rows: list[dict]) -> None:
        file_index = len(list(self._path.iterdir()))
        pq.write_table(
            make_arrow_table(rows, self._schema), self._path / f"{file_index}.parquet"
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingZone:
    return LandingZone(spark, tmp_path / "landing", schemas.LOG_BATCHES_SCHEMA)


def test_micro_batch_replay_after_crash_is_idempotent(messy_dir, folder, landing):
    class FailingSeasonPoints(SeasonPoints):
        def apply(self, batch_df):
            super().apply(batch_df)
            raise RuntimeError("stopped before the increment was acknowledged")

    scraped_rows = read_rows(messy_dir, "log_batches")
    landing.deliver(scraped_rows[::2])
    with pytest.raises(StreamingQueryException):
        FailingSeasonPoints(folder).catch_up(landing.stream)
    landing.deliver(scraped_rows[1::2])
    assert_matches_reference_sql(
        SeasonPoints(folder).catch_up(landing.stream), messy_dir, "stream_season_points"
    )


def test_correction_retracts_previous_row_from_totals(spark, folder):
    base_row = {
        "player_id": "p",
        "match_id": "m",
        "date": "2025-08-01",
        "position": "FW",
        "competition": "League",
    }
    job = SeasonPoints(folder)

    def apply_and_get_totals(batch_id: int, **overrides: str) -> list:
        job.apply(
            make_df(
                spark,
                [{**base_row, "batch_id": batch_id, **overrides}],
                schemas.LOG_BATCHES_SCHEMA,
            )
        )
        return job.result().select("season", "matches", "points").collect()

    assert apply_and_get_totals(1, season="2024-2025", goals="1") == [
        ("2024-2025", 1, 4)
    ]
    assert apply_and_get_totals(2, season="2025-2026", goals="2") == [
        ("2025-2026", 1, 8)
    ]
    assert apply_and_get_totals(3, season="2025-2026", competition="Cup") == []


def test_only_newer_successful_fetch_replaces_page_rows(spark, folder, tmp_path):
    landing = LandingZone(spark, tmp_path / "landing", schemas.SITE_PAGES_SCHEMA)

    def make_log_fetch(page_id: int, player_id: str, day: int, *match_ids: str) -> dict:
        html = odd_site.html_table(
            "matchlogs",
            *[odd_site.match(match_id, "2025-08-01") for match_id in match_ids],
        )
        return odd_site.make_fetch(page_id, odd_site.log_url(player_id), html, day)

    def ingest_and_get_rows(*fetches: dict) -> list:
        landing.deliver(list(fetches))
        return sorted(
            LogPageRows(folder)
            .catch_up(landing.stream)
            .select("page_id", "match_id")
            .collect()
        )

    assert ingest_and_get_rows(
        make_log_fetch(1, "a", 10, "m1", "m2"), make_log_fetch(2, "b", 10, "m3")
    ) == [(1, "m1"), (1, "m2"), (2, "m3")]
    assert ingest_and_get_rows(
        make_log_fetch(3, "a", 10, "m4"), make_log_fetch(4, "b", 12)
    ) == [(3, "m4")]
    failed_fetch = odd_site.make_fetch(6, odd_site.log_url("a"), None, 20)
    assert ingest_and_get_rows(make_log_fetch(5, "b", 11, "m5"), failed_fetch) == [
        (3, "m4")
    ]


def test_refresh_monitor_writes_only_changed_hours(
    messy_dir, folder, landing, monkeypatch
):
    scraped_rows = read_rows(messy_dir, "log_batches")
    written_row_counts = []
    landing.deliver(scraped_rows[1:])
    RefreshMonitor(folder).catch_up(landing.stream)
    landing.deliver(scraped_rows[:1])
    monkeypatch.setattr(
        KeyedTable,
        "replace_keys",
        lambda _, hourly_df: written_row_counts.append(hourly_df.count()),
    )
    RefreshMonitor(folder).catch_up(landing.stream)
    assert written_row_counts == [1]


def test_processing_time_trigger_matches_reference_sql(messy_dir, folder, landing):
    job = TeamResults(folder)
    landing.deliver(read_rows(messy_dir, "log_batches"))
    query = job.follow(landing.stream, "100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_reference_sql(job.result(), messy_dir, "stream_team_results")
