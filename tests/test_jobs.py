"""End-to-end job tests using the CLI and the weekly run."""

import datetime
from pathlib import Path

import pytest

from formcast.cli import main
from formcast.models.boosting import Boosting
from formcast.plans.workspace import Workspace
from formcast.rules import DEFAULT_SITE
from formcast.schemas import (
    FIXTURE_COLUMNS,
    FIXTURE_KEY,
    LOG_COLUMNS,
    LOG_KEY,
    LOG_ORDER,
)
from formcast.sources.folder import Folder
from formcast.sources.tables import read_table, table_path
from tests import brute_force
from tests.brute_force import last_per_key, pick
from tests.support import (
    assert_same_rows,
    with_ingest_seq,
    read_rows,
    rows_of,
    write_tables,
)

CUTOFF = datetime.date(2026, 1, 25)
FAST_BOOSTING = Boosting(trees=3)


def make_seeded_workspace(folder: Folder, data_dir: str) -> Workspace:
    logs_df, fixtures_df = (
        read_table(folder.spark, data_dir, name) for name in ("match_logs", "fixtures")
    )
    return Workspace(folder, initial_logs=logs_df, initial_fixtures=fixtures_df)


@pytest.fixture(scope="module")
def refreshed_dir(messy_dir, tmp_path_factory) -> str:
    """Write the logs and fixtures expected after a refresh, with ingest_seq assigned in table order."""

    def sort_and_number(
        rows: list[dict], columns: tuple, order_by: tuple
    ) -> list[dict]:
        rows = sorted(
            rows,
            key=lambda row: [(row[name] is None, row[name] or "") for name in order_by],
        )
        return with_ingest_seq(pick(row, *columns) for row in rows)

    site = brute_force.Site(read_rows(messy_dir, "site_pages"))
    existing_rows = sorted(
        read_rows(messy_dir, "match_logs"), key=lambda row: row["ingest_seq"]
    )
    logs = brute_force.merge_log_rows(
        existing_rows + site.crawl(DEFAULT_SITE.seasons[:1])
    )
    return write_tables(
        tmp_path_factory.mktemp("refreshed"),
        match_logs=sort_and_number(logs, LOG_COLUMNS, (*LOG_ORDER, "player_id")),
        fixtures=sort_and_number(
            last_per_key(site.fixtures(), *FIXTURE_KEY), FIXTURE_COLUMNS, FIXTURE_KEY
        ),
    )


def test_cli_runs_pipeline_end_to_end(spark, sample_dir, folder, tmp_path, capsys):
    def run_cli(*args: str) -> str:
        main([*args, "--workspace", folder.path])
        return capsys.readouterr().out

    site = brute_force.Site(read_rows(sample_dir, "site_pages"))
    pages_path = table_path(sample_dir, "site_pages")
    logs = Workspace(folder).logs
    run_cli("refresh", "--pages", pages_path)
    assert logs.read().count() == len(
        last_per_key(site.crawl(DEFAULT_SITE.seasons[:1]), *LOG_KEY)
    )
    run_cli("merge", "--batches", table_path(sample_dir, "log_batches"))
    assert logs.read().filter("batch_id IS NOT NULL").count() > 0
    run_cli("refresh", "--pages", pages_path, "--full-refresh")
    assert_same_rows(
        rows_of(logs.read().select(*LOG_COLUMNS)), last_per_key(site.crawl(), *LOG_KEY)
    )
    run_cli("stream", "logs", "--source", table_path(sample_dir, "log_batches"))
    assert "bad_score" in run_cli("validate")
    run_cli("prepare")
    assert "baseline_mae" in run_cli("train", "--trees", "2")
    output = run_cli("recommend", "--date", CUTOFF.isoformat(), "--top", "1")
    picks = rows_of(Workspace(folder).picks.read())
    assert picks and all(
        row["rank"] == 1 and row["player_id"] in output for row in picks
    )
    run_cli("settle", "--batches", table_path(sample_dir, "log_batches"))
    assert {row["cutoff"] for row in rows_of(Workspace(folder).settlements.read())} == {
        CUTOFF
    }
    assert "changed_columns" in run_cli("mend")

    run_cli("export", "features", "fixtures", "--to", str(tmp_path / "export"))
    other_folder = folder.sibling("elsewhere")
    fixtures_csv = next(tmp_path.glob("export/fixtures/*.csv"))
    seed_args = [
        f"--initial-features={tmp_path}/export/features",
        f"--initial-fixtures={fixtures_csv}",
    ]
    for command in (
        ["train", "--trees", "2"],
        ["recommend", "--date", CUTOFF.isoformat(), "--top", "1"],
    ):
        main([*command, "--workspace", other_folder.path, *seed_args])
    assert_same_rows(rows_of(Workspace(other_folder).picks.read()), picks)


def test_cli_imports_existing_csv_history(spark, folder, tmp_path):
    (tmp_path / "history.csv").write_text(
        "player_id,match_id,goals\np,m1,1\np,m1,2\n", encoding="utf-8"
    )
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "a.csv").write_text(
        "goals,match_id,player_id\n3,m1,p\n4,m2,p\n", encoding="utf-8"
    )
    (tmp_path / "old" / "b.csv").write_text(
        "match_id,player_id,goals\nm2,p,5\nm3,p,6,extra\n", encoding="utf-8"
    )
    history_args = ["--initial-logs", str(tmp_path / "history.csv")]
    main(
        [
            "import-csv",
            "--files",
            str(tmp_path / "old"),
            "--workspace",
            folder.path,
            *history_args,
        ]
    )
    workspace = Workspace(folder)
    assert sorted(workspace.logs.read().select("match_id", "goals").collect()) == [
        ("m1", "2"),
        ("m2", "5"),
    ]
    assert workspace.rejected_records.read().collect() == [(2, 2, "m3,p,6,extra")]
