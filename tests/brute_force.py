"""Slow, pure Python reference implementations of logic that SQL cannot express.

Covers HTML parsing, CSV parsing and log merging.
"""

import csv
import io
import re
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

from formcast.operators.pages import CELL_NAMES
from formcast.rules import DEFAULT_SITE
from formcast.schemas import FIXTURE_COLUMNS, LOG_COLUMNS, MATCH_COLUMNS, STAT_COLUMNS

BASE_URL = DEFAULT_SITE.base_url


class _TreeParser(HTMLParser):
    def __init__(self, root: Element, html: str):
        super().__init__()
        self.open, self.hidden = [root], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.open[-1], tag, {name: value or "" for name, value in attrs}
        )
        if tag not in ("br", "hr", "img", "input", "meta", "link", "col"):
            self.open.append(element)

    def handle_endtag(self, tag):
        if any(element.tag == tag for element in self.open):
            while self.open.pop().tag != tag:
                pass

    def handle_data(self, data):
        if self.open[-1].tag not in ("script", "style"):
            SubElement(self.open[-1], "#text").text = data.strip()

    def handle_comment(self, data):
        if "<table" in data or "<div" in data:
            self.hidden.append(data.strip())


def extract_commented_blocks(html: str) -> list[str]:
    return _TreeParser(Element("#page"), html).hidden


def parse_html(html: str) -> Element:
    root = Element("#page")
    _TreeParser(root, "\n".join(_TreeParser(root, html).hidden))
    return root


def get_text(element: Element) -> str | None:
    return "".join(element.itertext()) or None


def to_absolute_url(href: str) -> str:
    return href if re.match("https?://", href) else BASE_URL + href


def first_regex_match(pattern: str, text: str | None) -> str | None:
    return next(iter(re.findall(pattern, text or "")), None)


def extract_url_ids(url: str | None) -> dict:
    return {
        "player_id": first_regex_match("/players/([a-z0-9]+)/[^/?#]", url),
        "player_slug": first_regex_match("/players/[a-z0-9]+/([^/?#]+)", url),
        "match_id": first_regex_match("/matches/([a-z0-9]+)/", url),
    }


def pick(row: dict, *names: str) -> dict:
    return {name: row.get(name) for name in names}


class Site:
    """An in-memory site model built from the latest successful fetch of each URL."""

    def __init__(self, fetches: list[dict]):
        self.fetched = {row["url"] for row in fetches}
        sorted_fetches = sorted(
            fetches, key=lambda row: (row["fetched_at"], row["page_id"])
        )
        self.current = {
            row["url"]: row for row in sorted_fetches if row["html"] is not None
        }
        self.trees = {url: parse_html(row["html"]) for url, row in self.current.items()}
        self.tables = {url: self._tables(tree) for url, tree in self.trees.items()}

    @staticmethod
    def _tables(tree: Element) -> list[tuple[str, list[dict]]]:
        def parse_cells(row: Element) -> dict:
            values = {}
            for cell in reversed(row.findall(".//*[@data-stat]")):
                links = cell.findall(".//a")
                href = links[0].get("href") if links else None
                values[cell.get("data-stat")] = get_text([*links, cell][0]), (
                    to_absolute_url(href) if href else None
                )
            return values

        def parse_rows(table: Element) -> list[dict]:
            data_rows = set(tree.findall(".//tbody//tr[@data-row]"))
            return [
                parse_cells(row)
                for row in table.iter("tr")
                if row in data_rows
                and not {"thead", "partial_table"} & set(row.get("class", "").split())
            ]

        matching_tables = [
            table
            for table in tree.iter("table")
            if first_regex_match("matchlogs|schedule", table.get("id"))
        ]
        return [(table.get("id"), parse_rows(table)) for table in matching_tables]

    @staticmethod
    def _texts(cells: dict, columns: tuple[str, ...]) -> dict:
        return {
            name: cells.get(CELL_NAMES.get(name, name), [None])[0] for name in columns
        }

    def _row_links(
        self, url: str, tags: tuple[str, ...], stat: str, href_substring: str
    ) -> list[tuple[str, str]]:
        first_cells = [
            [
                cell
                for cell in row.findall(f".//*[@data-stat='{stat}']")
                if cell.tag in tags
            ][:1]
            for row in self.trees.get(url, Element("#page")).iter("tr")
        ]
        first_links = [
            [link for link in cell.iter("a") if href_substring in link.get("href", "")][
                :1
            ]
            for cell in sum(first_cells, [])
        ]
        return [
            (get_text(link), link.get("href").strip())
            for link in sum(first_links, [])
            if get_text(link)
        ]

    def cells(self) -> list[dict]:
        return [
            dict(
                url=url,
                table_pos=table_pos,
                table_id=table_id,
                row_pos=row_pos,
                stat=stat,
                text=text,
                href=href,
            )
            for url, tables in self.tables.items()
            for table_pos, (table_id, rows) in enumerate(tables, 1)
            for row_pos, cells in enumerate(rows, 1)
            for stat, (text, href) in cells.items()
        ]

    def links(self) -> list[tuple[str, str, str]]:
        return [
            (url, link.get("href"), to_absolute_url(link.get("href").strip()))
            for url, tree in self.trees.items()
            for link in tree.iter("a")
            if link.get("href")
        ]

    def teams(self) -> list[dict]:
        teams = []
        for url in sorted(url for url in self.trees if "/comps/" in url):
            hrefs = dict(self._row_links(url, ("td",), "team", "/squads/"))
            for team_pos, team in enumerate(hrefs, 1):
                teams.append(
                    dict(
                        league_url=url,
                        team=team,
                        team_pos=team_pos,
                        team_url=to_absolute_url(hrefs[team]),
                    )
                )
        return teams

    def player_links(self, team_url: str) -> list[dict]:
        return [
            dict(
                player=name,
                player_url=to_absolute_url(href),
                **pick(extract_url_ids(href), "player_id", "player_slug"),
            )
            for name, href in self._row_links(
                team_url, ("th", "td"), "player", "/players/"
            )
            if extract_url_ids(href)["player_id"]
        ]

    def roster(self, team_url: str) -> list[dict]:
        links_by_name = {link["player"]: link for link in self.player_links(team_url)}
        return [
            dict(link, team_url=team_url, roster_pos=roster_pos)
            for roster_pos, link in enumerate(links_by_name.values(), 1)
        ]

    def unplayed(self, url: str) -> list[dict]:
        columns = tuple(name for name in FIXTURE_COLUMNS if name != "team")
        rows = [
            dict(
                self._texts(cells, columns),
                url=url,
                table_pos=table_pos,
                row_pos=row_pos,
            )
            for table_pos, (_, table) in enumerate(self.tables.get(url, []), 1)
            for row_pos, cells in enumerate(table, 1)
            if not self._texts(cells, ("result",))["result"]
        ]
        return [
            row
            for row in rows
            if row["date"] and row["opponent"] and row["competition"] == "League"
        ]

    def fixtures(self) -> list[dict]:
        return [
            pick(row | team, "league_url", "row_pos", *FIXTURE_COLUMNS)
            for team in self.teams()
            for rows in [self.unplayed(team["team_url"])]
            for row in rows
            if row["table_pos"] == rows[0]["table_pos"]
        ]

    def match_rows(self, url: str) -> list[dict]:
        tables = [
            rows
            for table_id, rows in self.tables.get(url, [])
            if "matchlogs" in table_id
        ]
        records = []
        for row_pos, cells in enumerate(
            tables[0] if tables and "/matchlogs/" in url else [], 1
        ):
            hrefs = [
                cells[stat][1] for stat in ("match_report", "date") if stat in cells
            ]
            match_url = next(filter(None, hrefs), None)
            link = dict(
                match_url=match_url, match_id=extract_url_ids(match_url)["match_id"]
            )
            records.append(
                dict(
                    self._texts(cells, MATCH_COLUMNS + STAT_COLUMNS),
                    url=url,
                    row_pos=row_pos,
                    **link,
                )
            )
        return [record for record in records if record["date"]]

    def manifest(self, seasons=DEFAULT_SITE.seasons) -> list[dict]:
        manifest_rows = [
            team | player | {"season": season}
            for team in self.teams()
            for player in self.roster(team["team_url"])
            for season in seasons
        ]
        for row in manifest_rows:
            url = (
                BASE_URL
                + "/en/players/{player_id}/matchlogs/{season}/{player_slug}-Match-Logs".format(
                    **row
                )
            )
            status = (
                "stored"
                if url in self.current
                else "failed" if url in self.fetched else "missing"
            )
            row.update(
                url=url, status=status, page_id=self.current.get(url, {}).get("page_id")
            )
            del row["team_url"]
        return manifest_rows

    def crawl(self, seasons=DEFAULT_SITE.seasons) -> list[dict]:
        pages = self.manifest(seasons)
        return [
            pick(page | row, *LOG_COLUMNS)
            for page in pages
            for row in self.match_rows(page["url"])
        ]


def last_per_key(rows: list[dict], *keys: str) -> list[dict]:
    return list({tuple(row[key] for key in keys): row for row in rows}.values())


def merge_log_rows(rows_in_arrival_order: list[dict]) -> list[dict]:
    def precedence_key(row: dict) -> list:
        return [
            (row[name] is None, row[name] or "")
            for name in ("season", "date", "player")
        ]

    return last_per_key(
        sorted(rows_in_arrival_order, key=precedence_key), "player_id", "match_id"
    )


def parse_csv_records(files: list[dict]) -> tuple[list[dict], list[dict]]:
    """Parse whole CSV files and return the accepted and rejected records, in file order."""
    accepted, rejected = [], []
    for file in sorted(files, key=lambda file: file["file_id"]):
        text = (file["content"] or "").removeprefix("\ufeff")
        header, *records = [
            line for line in csv.reader(io.StringIO(text, newline="")) if line
        ] or [[]]
        for record_no, fields in enumerate(records, 1):
            record_key = {"file_id": file["file_id"], "record_no": record_no}
            values = dict(reversed(list(zip(header, fields))))
            if len(fields) > len(header):
                rejected.append(record_key)
            else:
                accepted.append(
                    record_key
                    | {name: values.get(name) or None for name in LOG_COLUMNS}
                )
    return accepted, rejected
