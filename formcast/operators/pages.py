"""Select the current version of stored pages and parse their cells, links, teams, players and matches.

`pages` is always the raw table of fetches, including outdated versions and failed attempts.
`parsed_pages` holds already parsed pages, with the extractor output named in each docstring.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    isnotnull,
    isnull,
    length,
    max_by,
    pmod,
    posexplode,
    size,
    struct,
    when,
    zeroifnull,
)

from formcast.functions import links
from formcast.functions.markup import extract_commented_blocks
from formcast.operators.keyed import first_per_key
from formcast.rules import DEFAULT_SITE, STANDARD_RULES, Rules, Site
from formcast.schemas import FIXTURE_COLUMNS, MATCH_COLUMNS, STAT_COLUMNS
from formcast.sources import page_reader
from formcast.sources.page_reader import PageExtractor
from formcast.sources.scratch import staged

# Extractors for player match logs and for any table of matches, selected by table id substring.
LOG_TABLES = page_reader.tables(["matchlogs"])
SCHEDULE_TABLES = page_reader.tables(["matchlogs", "schedule"])
TEAM_CELLS = page_reader.cell_links(["td"], "team")
PLAYER_CELLS = page_reader.cell_links(["th", "td"], "player")

# Maps a column name to its source cell's `data-stat` attribute, where the two differ.
CELL_NAMES = {
    "day": "dayofweek",
    "competition": "comp",
    "started": "game_started",
    "yellow_cards": "cards_yellow",
    "red_cards": "cards_red",
    "gk_shots_against": "gk_shots_on_target_against",
    "gk_clean_sheet": "gk_clean_sheets",
}

# A page's current version is the successful fetch that sorts highest on these columns.
FETCH_ORDER = ("fetched_at", "page_id")
_PAGE_ID_SLOTS = 2**23


def current_fetches(pages: DataFrame) -> DataFrame:
    """Return each URL's latest successful fetch, ignoring failed retries and late-arriving old versions."""
    fetches = pages.dropna(subset="html").select("url", *FETCH_ORDER)
    return first_per_key(fetches, ["url"], [*map(desc, FETCH_ORDER)])


def read_fetches(
    pages: DataFrame, fetches: DataFrame, *extractors: PageExtractor
) -> DataFrame:
    """Return `url` and the extractor output for each `page_id` in `fetches`, which should be materialized.

    Pages are parsed in the scan stage, so HTML is never shuffled. Other fetches are pre-filtered on
    the low bits of their ids, which keeps the broadcast bounded for any number of pages. False
    positives are dropped after parsing.
    """
    bucket = pmod("page_id", _PAGE_ID_SLOTS).alias("slot")
    candidates = pages.select("page_id", "url", "html", bucket)
    candidates = candidates.join(
        broadcast(fetches.select(bucket).distinct()), "slot", "left_semi"
    )
    return (
        page_reader.read_pages(candidates.drop("slot"), *extractors)
        .join(fetches, "page_id", "left_semi")
        .drop("page_id")
    )


def read_current_pages(pages: DataFrame, *extractors: PageExtractor) -> DataFrame:
    """Return `url` and the extractor output for the current version of each page."""
    return read_fetches(
        pages, staged(current_fetches(pages).select("page_id")), *extractors
    )


def build_page_index(pages: DataFrame) -> DataFrame:
    """Return each URL's current page id, HTML length and fetch counts, without shuffling HTML.

    `page_id` is null if every fetch failed.
    """
    sizes = pages.select(
        "url", *FETCH_ORDER, length("html").cast("long").alias("html_chars")
    )
    recency = when(isnotnull("html_chars"), struct(*FETCH_ORDER))
    return sizes.groupBy("url").agg(
        max_by("page_id", recency).alias("page_id"),
        links.page_kind().alias("kind"),
        max_by("html_chars", recency).alias("html_chars"),
        count("*").alias("copies"),
        count_if(isnull("html_chars")).alias("failed"),
    )


def expand_comments(pages: DataFrame) -> DataFrame:
    """Append the contents of each fetched page's HTML comments to the page, separated by newlines."""
    blocks = pages.dropna(subset="html").withColumn(
        "blocks", extract_commented_blocks("html")
    )
    return blocks.select(
        "page_id",
        size("blocks").alias("revealed"),
        concat_ws("\n", "html", "blocks").alias("expanded"),
    )


def table_rows(parsed_pages: DataFrame) -> DataFrame:
    """Explode the pages' `SCHEDULE_TABLES` into data rows with their `cells`."""
    tables = _posexplode_one_based(
        parsed_pages.select("url", "tables"), "tables", "table_pos", "table"
    )
    return _posexplode_one_based(
        tables.select("url", "table_pos", "table.*"), "rows", "row_pos", "cells"
    )


def parse_table_cells(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return every cell of the current log and schedule tables, with its text and absolute URL."""
    rows = table_rows(read_current_pages(pages, SCHEDULE_TABLES))
    cells = rows.select("*", explode("cells").alias("stat", "cell"))
    href = links.absolute_url(col("cell.href"), site.base_url).alias("href")
    return cells.select(
        "url", "table_pos", "table_id", "row_pos", "stat", "cell.text", href
    )


def compute_cell_coverage(pages: DataFrame) -> DataFrame:
    """Count the cells that are present, populated and linked for each table id and statistic."""
    rows = table_rows(read_current_pages(pages, SCHEDULE_TABLES))
    cells = rows.select(
        "url", "table_id", posexplode("cells").alias("place", "stat", "cell")
    )
    coverage = cells.groupBy("table_id", "stat").agg(
        count_distinct("url").alias("n_pages"),
        count_if(col("place") == 0).alias("table_rows"),
        count("*").alias("cells"),
        count("cell.text").alias("filled"),
        count("cell.href").alias("linked"),
    )
    # Each row was counted only under its first cell; a window partition has one row per table column.
    return coverage.withColumn(
        "table_rows", F.sum("table_rows").over(Window.partitionBy("table_id"))
    )


def parse_page_hrefs(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return every link in the current pages, with its raw `href` and absolute `target`."""
    hrefs = read_current_pages(pages, page_reader.hrefs()).select(
        "url", explode("hrefs").alias("href")
    )
    return hrefs.withColumn(
        "target", links.absolute_url(links.strip("href"), site.base_url)
    )


def build_link_index(pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return each URL linked from the current pages, its ids, and whether it has been fetched."""
    targets = (
        parse_page_hrefs(pages, site)
        .groupBy("target")
        .agg(count("*").alias("links"), count_distinct("url").alias("n_pages"))
    )
    stored = build_page_index(pages).select(col("url").alias("target"), "page_id")
    return targets.join(stored, "target", "left").select(
        "target",
        "links",
        "n_pages",
        links.extract_player_id("target").alias("player_id"),
        links.extract_player_slug("target").alias("player_slug"),
        links.extract_match_id("target").alias("match_id"),
        isnotnull("page_id").alias("is_stored"),
    )


def parse_team_links(parsed_pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract team links from the `TEAM_CELLS` of league pages."""
    row_links = _row_links(parsed_pages, links.PAGE_MARKERS["squad"])
    return row_links.select(
        col("url").alias("league_url"),
        "link_pos",
        col("text").alias("team"),
        links.absolute_url(col("href"), site.base_url).alias("team_url"),
    )


def player_links(parsed_pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract player links from the `PLAYER_CELLS` of team pages, dropping links without an id."""
    row_links = _row_links(parsed_pages, links.PLAYER_MARKER)
    return row_links.select(
        col("url").alias("team_url"),
        "link_pos",
        col("text").alias("player"),
        links.extract_player_id("href").alias("player_id"),
        links.extract_player_slug("href").alias("player_slug"),
        links.absolute_url(col("href"), site.base_url).alias("player_url"),
    ).dropna(subset="player_id")


def parse_unplayed_matches(
    parsed_pages: DataFrame, rules: Rules = STANDARD_RULES
) -> DataFrame:
    """Extract scheduled league matches that have no result yet from the pages' `SCHEDULE_TABLES`."""
    is_scheduled = _cell_text("date").isNotNull() & _cell_text("opponent").isNotNull()
    is_pending = (_cell_text("competition") == rules.league) & _cell_text(
        "result"
    ).isNull()
    fixture_columns = [
        _cell_text(name).alias(name) for name in FIXTURE_COLUMNS if name != "team"
    ]
    rows = table_rows(parsed_pages).filter(is_scheduled & is_pending)
    return rows.select("url", "table_pos", "row_pos", *fixture_columns)


def match_rows(parsed_pages: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract dated rows from the first of each page's `LOG_TABLES` as strings, keyed by `url` and `row_pos`."""
    first_table = parsed_pages.select("url", get("tables", 0)["rows"].alias("rows"))
    cells = col("cells")
    report_href = coalesce(cells["match_report"]["href"], cells["date"]["href"])
    return (
        _posexplode_one_based(first_table, "rows", "row_pos", "cells")
        .select(
            "url",
            "row_pos",
            *[_cell_text(name).alias(name) for name in (*MATCH_COLUMNS, *STAT_COLUMNS)],
            links.absolute_url(report_href, site.base_url).alias("match_url"),
        )
        .dropna(subset="date")
        .withColumn("match_id", links.extract_match_id("match_url"))
    )


def match_count() -> Column:
    """Count the rows that `match_rows` would return for a parsed page."""
    dated_rows = F.filter(
        get("tables", 0)["rows"], lambda cells: cells["date"]["text"].isNotNull()
    )
    return zeroifnull(array_size(dated_rows))


def _cell_text(column: str) -> Column:
    return col("cells")[CELL_NAMES.get(column, column)]["text"]


def _posexplode_one_based(
    df: DataFrame, array_col: str, position_col: str, item_col: str
) -> DataFrame:
    exploded = df.select("*", posexplode(array_col).alias(position_col, item_col)).drop(
        array_col
    )
    return exploded.withColumn(position_col, col(position_col) + 1)


def _row_links(parsed_pages: DataFrame, marker: str) -> DataFrame:
    """Return the first link containing `marker` in each table row's `cell_links`, if it has text."""
    first_link = get(F.filter("links", lambda link: link["href"].contains(marker)), 0)
    return (
        _posexplode_one_based(
            parsed_pages.select("url", "cell_links"), "cell_links", "link_pos", "links"
        )
        .withColumn("link", first_link)
        .select("url", "link_pos", "link.text", links.strip("link.href").alias("href"))
        .dropna(subset="text")
    )
