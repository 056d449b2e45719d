"""Tests that extraction and refreshes match a reference tree traversal of the same pages."""

from collections import Counter, defaultdict

import pytest

from formcast import schemas
from formcast.operators import pages
from formcast.plans.ingest import Refresh, refresh
from formcast.plans.workspace import Workspace
from formcast.queries import extraction, ingestion, live
from formcast.rules import DEFAULT_SITE
from formcast.schemas import FIXTURE_COLUMNS, FIXTURE_KEY, LOG_COLUMNS, LOG_KEY
from formcast.sources import page_reader
from tests import brute_force, odd_site
from tests.brute_force import last_per_key, pick
from tests.support import (
    assert_same_rows,
    column,
    make_df,
    make_logs_df,
    read_rows,
    rows_of,
    write_tables,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def data_dir(request, larger_dir, sample_dir, tmp_path_factory) -> str:
    fetches = (
        read_rows(larger_dir, "site_pages")
        if request.param == "sample"
        else odd_site.make_fetches()
    )
    existing_rows = read_rows(larger_dir, "match_logs")[::10]
    return write_tables(
        tmp_path_factory.mktemp("site"), site_pages=fetches, match_logs=existing_rows
    )


@pytest.fixture(scope="module")
def site(data_dir) -> brute_force.Site:
    return brute_force.Site(read_rows(data_dir, "site_pages"))


@pytest.fixture
def check(spark, data_dir):
    def assert_query_returns(query, expected: list[dict]) -> None:
        assert expected
        assert_same_rows(rows_of(query(spark, data_dir)), expected)

    return assert_query_returns


def test_expand_comments(check, data_dir):
    expected = [
        {
            "page_id": row["page_id"],
            "revealed": len(blocks),
            "expanded": "\n".join([row["html"], *blocks]),
        }
        for row in read_rows(data_dir, "site_pages")
        if row["html"] is not None
        for blocks in [brute_force.extract_commented_blocks(row["html"])]
    ]
    check(extraction.expand_comments, expected)


def test_extract_cells(check, site):
    check(extraction.extract_cells, site.cells())


def test_cell_coverage(check, site):
    cells_by_stat = defaultdict(list)
    rows_by_table = defaultdict(set)
    for cell in site.cells():
        cells_by_stat[cell["table_id"], cell["stat"]].append(cell)
        rows_by_table[cell["table_id"]].add(
            (cell["url"], cell["table_pos"], cell["row_pos"])
        )
    expected = [
        {
            "table_id": table_id,
            "stat": stat,
            "n_pages": len({cell["url"] for cell in cells}),
            "table_rows": len(rows_by_table[table_id]),
            "cells": len(cells),
            "filled": sum(cell["text"] is not None for cell in cells),
            "linked": sum(cell["href"] is not None for cell in cells),
        }
        for (table_id, stat), cells in cells_by_stat.items()
    ]
    check(extraction.cell_coverage, expected)


def test_link_graph(check, site):
    counts = Counter(site.links()).items()
    check(
        extraction.absolute_urls,
        [dict(url=u, href=h, target=t, links=n) for (u, h, t), n in counts],
    )


def test_link_index(check, site):
    referrers_by_target = defaultdict(list)
    for url, _, target in site.links():
        referrers_by_target[target].append(url)
    expected = [
        dict(
            target=target,
            links=len(urls),
            n_pages=len(set(urls)),
            is_stored=target in site.current,
        )
        | brute_force.extract_url_ids(target)
        for target, urls in referrers_by_target.items()
    ]
    check(extraction.page_links, expected)


def test_extract_teams(check, site):
    check(extraction.extract_teams, site.teams())


def test_extract_roster(check, site):
    team_urls = {team["team_url"] for team in site.teams()}
    check(
        extraction.extract_roster,
        [player for url in team_urls for player in site.roster(url)],
    )


def test_roster_name_collisions(check, site):
    collisions = set()
    for url in {team["team_url"] for team in site.teams()}:
        player_id_by_name = {
            player["player"]: player["player_id"] for player in site.roster(url)
        }
        for link in site.player_links(url):
            if link["player_id"] not in player_id_by_name.values():
                collisions.add(
                    (
                        url,
                        link["player"],
                        link["player_id"],
                        player_id_by_name[link["player"]],
                    )
                )
    columns = ("team_url", "player", "lost_player_id", "kept_player_id")
    check(
        extraction.roster_namesakes,
        [dict(zip(columns, values)) for values in collisions],
    )


def test_unplayed_matches(check, site):
    expected = [
        row for url in site.current if "/squads/" in url for row in site.unplayed(url)
    ]
    check(extraction.filter_unplayed, expected)


def test_extract_fixtures(check, site):
    check(extraction.extract_fixtures, site.fixtures())


def test_extract_match_logs(check, site):
    check(
        extraction.extract_match_logs,
        [row for url in site.current for row in site.match_rows(url)],
    )


def test_stream_log_pages(check, site):
    expected = [
        row | pick(fetch, "page_id")
        for url, fetch in site.current.items()
        for row in site.match_rows(url)
    ]
    check(live.stream_log_pages, expected)


def test_page_manifest(check, site):
    check(extraction.page_manifest, site.manifest())


def test_ingest_counts(check, site):
    manifest = site.manifest()
    fixtures = site.fixtures()
    expected = []
    for team in site.teams():
        key = pick(team, "league_url", "team")
        required_pages = [page for page in manifest if pick(page, *key) == key]
        row_counts = [
            len(site.match_rows(page["url"]))
            for page in required_pages
            if page["status"] == "stored"
        ]
        counts = {
            "has_page": team["team_url"] in site.current,
            "players": len(site.roster(team["team_url"])),
            "n_fixtures": sum(pick(fixture, *key) == key for fixture in fixtures),
            "pages_wanted": len(required_pages),
            "pages_stored": len(row_counts),
            "pages_empty": row_counts.count(0),
            "log_rows": sum(row_counts),
        }
        expected.append(key | counts)
    check(extraction.ingest_counts, expected)


def test_fixture_refresh(check, site):
    expected = [
        pick(row, *FIXTURE_COLUMNS)
        for row in last_per_key(site.fixtures(), *FIXTURE_KEY)
    ]
    check(ingestion.refresh_fixtures, expected)


def test_full_refresh(check, site):
    check(ingestion.ingest_full_refresh, last_per_key(site.crawl(), *LOG_KEY))


@pytest.mark.parametrize(
    ("query", "seasons"),
    [
        (ingestion.ingest_current_season, DEFAULT_SITE.seasons[:1]),
        (ingestion.ingest_all_seasons, DEFAULT_SITE.seasons),
    ],
)
def test_refresh_merges_into_existing_logs(check, site, data_dir, query, seasons):
    existing_rows = sorted(
        read_rows(data_dir, "match_logs"), key=lambda row: row["ingest_seq"]
    )
    check(
        query,
        [
            pick(row, *LOG_COLUMNS)
            for row in brute_force.merge_log_rows(existing_rows + site.crawl(seasons))
        ],
    )


def test_malformed_html_yields_expected_rows(spark):
    pages_df = pages.read_current_pages(
        make_df(spark, odd_site.make_fetches(), schemas.SITE_PAGES_SCHEMA),
        pages.LOG_TABLES,
    )
    matches_df = pages.match_rows(
        pages_df.filter(pages_df.url == odd_site.log_url("b2"))
    ).orderBy("row_pos")
    assert matches_df.select(
        "row_pos", "date", "result", "team", "goals", "match_id"
    ).collect() == [
        (1, "2025-08-01", "W2–1", None, None, None),
        (3, "2025-08-02", None, "North", None, None),
        (4, "2025-08-03", None, None, "12", None),
        (5, "2025-08-04Week 1", None, None, None, None),
        (7, "2025-08-05", None, None, "0", "m1"),
        (8, "2025-08-06", None, None, None, "m2"),
    ]


def test_malformed_html_matches_reference_parser(spark):
    fetches = odd_site.make_malformed_fetches(400)
    fetches_df = make_df(spark, fetches, schemas.SITE_PAGES_SCHEMA)
    site = brute_force.Site(fetches)
    assert len(site.cells()) > 1000
    assert_same_rows(rows_of(pages.parse_table_cells(fetches_df)), site.cells())
    assert sorted(map(tuple, pages.parse_page_hrefs(fetches_df).collect())) == sorted(
        site.links()
    )
    expected_html = [
        "\n".join([row["html"], *brute_force.extract_commented_blocks(row["html"])])
        for row in fetches
    ]
    assert (
        column(pages.expand_comments(fetches_df), "expanded", "page_id")
        == expected_html
    )


def test_undecodable_text_becomes_replacement_character(spark):
    # Deliberately corrupt input: an oversized numeric entity, and an invalid UTF-8 byte replacing the '@'.
    page = odd_site.html_table(
        "matchlogs", odd_site.html_row(date=f"a&#{'9' * 5000};b@c")
    )
    fetches_df = make_df(
        spark, [odd_site.make_fetch(1, "url", page)], schemas.SITE_PAGES_SCHEMA
    )
    corrupted_df = fetches_df.selectExpr(
        "* EXCEPT (html)", "replace(html, '@', string(unhex('FF'))) AS html"
    )
    assert (
        pages.match_rows(pages.read_current_pages(corrupted_df, pages.LOG_TABLES))
        .first()
        .date
        == "a\ufffdb\ufffdc"
    )


def test_unclosed_comments_and_long_pages(spark):
    table = odd_site.html_table("matchlogs", odd_site.match("m1", "2025-08-01"))
    long_page = "<p class='x'>text " * 100_000 + f"<!--{table}-->"
    documents = [
        f"<p><!-- {table}",
        f"<script><!--{table}-->",
        f"<!--{table}--><!-- {table}",
        long_page,
    ]
    fetches_df = make_df(
        spark,
        [odd_site.make_fetch(n, str(n), html) for n, html in enumerate(documents)],
        schemas.SITE_PAGES_SCHEMA,
    )
    revealed_counts = (
        pages.expand_comments(fetches_df)
        .orderBy("page_id")
        .select("revealed")
        .collect()
    )
    assert revealed_counts == [(0,), (0,), (1,), (1,)]
    pages_df = pages.read_current_pages(fetches_df, pages.LOG_TABLES)
    assert sorted(row.url for row in pages.match_rows(pages_df).collect()) == ["2", "3"]


@pytest.mark.parametrize("mode", [Refresh.CURRENT_SEASON, Refresh.FULL])
def test_refresh_is_idempotent(spark, folder, mode):
    existing_df = make_logs_df(
        spark,
        {
            "player_id": "c3",
            "match_id": "m1",
            "season": "2025-2026",
            "date": "2025-01-01",
        },
    )
    workspace = Workspace(folder, initial_logs=existing_df)
    fetches_df = make_df(spark, odd_site.make_fetches(), schemas.SITE_PAGES_SCHEMA)
    first_report = refresh(workspace, fetches_df, mode)
    first_run_rows = rows_of(workspace.logs.read())
    assert first_report.log_rows == len(first_run_rows)
    assert refresh(workspace, fetches_df, mode) == first_report
    assert_same_rows(rows_of(workspace.logs.read()), first_run_rows)


@pytest.mark.parametrize("mode", [Refresh.CURRENT_SEASON, Refresh.FULL])
def test_empty_crawl_preserves_existing_data(spark, folder, mode):
    fixtures_df = make_df(
        spark,
        [{"ingest_seq": n, "team": "North"} for n in (1, 2)],
        schemas.FIXTURES_SCHEMA,
    )
    workspace = Workspace(
        folder, initial_logs=make_logs_df(spark, {}, {}), initial_fixtures=fixtures_df
    )
    report = refresh(workspace, make_df(spark, [], schemas.SITE_PAGES_SCHEMA), mode)
    assert (report.crawled_rows, report.log_rows, report.fixtures_saved) == (0, 2, 0)
    assert workspace.fixtures.read().count() == 2
    assert not folder.exists()


def test_tag_cache_size_is_bounded():
    targets = [f"/{n}" for n in range(50_000)]
    tag_cache = page_reader._TagCache()
    page = page_reader._Page(
        "".join(f'<a href="{target}">x</a>' for target in targets), tag_cache
    )
    assert page_reader.hrefs().read(page) == targets
    assert len(tag_cache) <= 20_000
