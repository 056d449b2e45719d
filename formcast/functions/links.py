"""URL helpers: resolve relative links, extract ids and build match log URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, concat, format_string, lit, when

from formcast.functions.parsing import first_match

# URL substring that identifies each page type. Checked in order; the first match wins.
PAGE_MARKERS = {"league": "/comps/", "squad": "/squads/", "log": "/matchlogs/"}
PLAYER_MARKER = "/players/"

# The site's URL formats.
_PLAYER_PATH = "/players/([a-z0-9]+)/([^/?#]+)"
_MATCH_PATH = "/matches/([a-z0-9]+)/"
_LOG_PAGE = "%s/en/players/%s/matchlogs/%s/%s-Match-Logs"

_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return btrim(text, lit(_WHITESPACE))


def absolute_url(href: Column, base_url: str) -> Column:
    """Prefix `href` with `base_url` unless it is already an absolute HTTP(S) URL."""
    return when(href.rlike("^https?://"), href).otherwise(concat(lit(base_url), href))


def extract_player_id(url: Column | str) -> Column:
    """Return the id from a player URL, or null."""
    return first_match(url, _PLAYER_PATH, 1)


def extract_player_slug(url: Column | str) -> Column:
    """Return the name slug from a player URL, or null."""
    return first_match(url, _PLAYER_PATH, 2)


def extract_match_id(url: Column | str) -> Column:
    """Return the id from a match report URL, or null."""
    return first_match(url, _MATCH_PATH)


def log_page_url(base_url: str) -> Column:
    """Build the match log URL for the row's player and season."""
    return format_string(_LOG_PAGE, lit(base_url), "player_id", "season", "player_slug")


def is_page(page_type: str) -> Column:
    """Check whether `url` contains the marker for the given page type."""
    return col("url").contains(PAGE_MARKERS[page_type])


def page_kind() -> Column:
    """Classify `url` as 'league', 'squad', 'log' or 'other'."""
    return coalesce(
        *[when(is_page(page_type), page_type) for page_type in PAGE_MARKERS],
        lit("other")
    )
