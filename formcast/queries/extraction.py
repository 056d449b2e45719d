"""Queries that extract data from the fetched pages."""

from pyspark.sql import DataFrame, SparkSession

from formcast.functions.links import is_page
from formcast.operators import pages
from formcast.operators.crawl import league_teams
from formcast.queries.inputs import crawl, rules, site
from formcast.sources.tables import read_table


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version of each page used for extraction, with its fetch and failure counts."""
    return pages.build_page_index(_read_site_pages(spark, data_dir)).dropna(
        subset="page_id"
    )


def expand_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fetched page with the tables and blocks from its HTML comments appended."""
    return pages.expand_comments(_read_site_pages(spark, data_dir))


def extract_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text and link from every cell in the log and schedule tables."""
    return pages.parse_table_cells(_read_site_pages(spark, data_dir), site(spark))


def cell_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each cell is present, populated and linked. A drop indicates a page layout change."""
    return pages.compute_cell_coverage(_read_site_pages(spark, data_dir))


def extract_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the teams and their page URLs from each league page."""
    return league_teams(_read_site_pages(spark, data_dir), site(spark))


def extract_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the players from each team page, with id, slug and URL."""
    return crawl(spark, data_dir).roster()


def roster_namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find players dropped from a roster because a teammate has the same name."""
    return crawl(spark, data_dir).lost_namesakes()


def filter_unplayed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unplayed league matches from every schedule on every team page, linked or not."""
    team_pages = _read_site_pages(spark, data_dir).filter(is_page("squad"))
    return pages.parse_unplayed_matches(
        pages.read_current_pages(team_pages, pages.SCHEDULE_TABLES), rules(spark)
    )


def extract_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the unplayed league matches for each listed team."""
    return crawl(spark, data_dir).fixtures()


def extract_match_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one row per match from each player's season page."""
    log_pages = _read_site_pages(spark, data_dir).filter(is_page("log"))
    return pages.match_rows(
        pages.read_current_pages(log_pages, pages.LOG_TABLES), site(spark)
    )


def page_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log page for each listed player and season, and whether it still needs to be fetched."""
    return crawl(spark, data_dir).manifest()


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players, fixtures, log pages and match rows in the stored pages, per team."""
    return crawl(spark, data_dir).audit()


def absolute_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the link graph: each page's raw hrefs and absolute URLs, with occurrence counts."""
    hrefs = pages.parse_page_hrefs(_read_site_pages(spark, data_dir), site(spark))
    return (
        hrefs.groupBy("url", "href", "target")
        .count()
        .withColumnRenamed("count", "links")
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every linked URL with the ids it contains and whether its page is stored."""
    return pages.build_link_index(_read_site_pages(spark, data_dir), site(spark))


def _read_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages")
