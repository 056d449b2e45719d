"""A small synthetic test site covering a wide range of malformed HTML."""

import datetime
import random

from formcast.rules import DEFAULT_SITE

BASE_URL = DEFAULT_SITE.base_url


def html_row(attributes: str = "data-row=0", **cells: str) -> str:
    return (
        f"<tr {attributes}>"
        + "".join(f'<td data-stat="{k}">{v}</td>' for k, v in cells.items())
        + "</tr>"
    )


def html_table(table_id: str, *rows: str) -> str:
    return (
        f'<table title="a > b" id="{table_id}"><tbody>{"".join(rows)}</tbody></table>'
    )


def link(href: str, text: str) -> str:
    return f'<a href="{href}">{text}</a>'


def match(match_id: str, date: str, goals: str = "0") -> str:
    return html_row(
        date=link(f"/en/matches/{match_id}/x", date), comp="League", goals=goals
    )


def log_url(player_id: str, season: str = DEFAULT_SITE.current_season) -> str:
    return f"{BASE_URL}/en/players/{player_id}/matchlogs/{season}/P-Match-Logs"


def make_fetch(page_id: int, url: str, html: str | None, day: int = 10) -> dict:
    return {
        "page_id": page_id,
        "url": url,
        "html": html,
        "fetched_at": datetime.datetime(2026, 1, day),
    }


def make_fetches() -> list[dict]:
    def make_fixture_row(date: str, **cells: str) -> str:
        return html_row(date=date, **{"comp": "League", "opponent": "South", **cells})

    def make_player_row(player_id: str, name: str) -> str:
        return html_row(player=link(f"/en/players/{player_id}/P?tab=1", name))

    first_league_html = (
        f"<!-- {html_table('more', html_row(team=link(' /en/squads/n/North ', 'North')))} -->"
        + html_table(
            "standings",
            html_row(
                team=link("/en/regions/1", "Region")
                + link("/en/squads/old/North", "North")
            ),
            html_row(team=link(f"{BASE_URL}/en/squads/s/South", "<b>So</b> uth")),
            html_row(
                team=link("/en/squads/blank/x", "&nbsp;")
                + link("/en/squads/later/x", "Later")
            ),
            '<tr><th data-stat="team"><a href="/en/squads/th/x">Header</a></th></tr>',
            html_row(team=link("/en/squads/gone/Gone", "Gone &amp; Lost")),
        )
    )
    undated_rows = [
        make_fixture_row("TBD", round="1"),
        make_fixture_row("TBD", round="2"),
        make_fixture_row(""),
    ]
    north_html = (
        html_table(
            "squad",
            make_player_row("a1", "Twin"),
            make_player_row("b2", "Solo"),
            make_player_row("c3", "Twin"),
            make_player_row("XX", "Bad"),
        )
        + html_table(
            "schedule_played",
            make_fixture_row("2026-01-01", result="W 1–0"),
            make_fixture_row("2026-03-01", comp="Cup"),
        )
        + f"<!--{html_table('matchlogs_for', *undated_rows)}-->"
        + f"<!--{html_table('schedule_next', make_fixture_row('2027-01-01'))}-->"
    )
    south_html = html_table(
        "squad",
        make_player_row("b2", "Solo"),
        make_player_row("d4", "Failed"),
        make_player_row("e5", "Empty"),
    )
    malformed_html = (
        f"<SCRIPT type='x'>s = '<!-- {html_table('matchlogs_script', match('no', '2025-01-01'))} -->'</SCRIPT >"
        '<style>/* <!-- <div> */</style><p title="<!-- <div> -->"><!-- a remark --><!-- <TABLE> -->'
        f"<!-- {html_table('matchlogs_hidden', match('no', '2025-01-02'))} -->"
        "<TABLE ID='matchlogs_all'><thead><tr data-row><td data-stat=date>head</td></tr></thead><TBODY>"
        + html_row('data-row class="x thead"', date="Date")
        + html_row("data-row class='partial_table'", date="part")
        + html_row("class=total", date="sum")
        + html_row(
            'data-row class="theader"',
            date="2025-08-01",
            result="<b>W</b> 2&ndash;1<br>",
            xg="&nbsp;",
        )
        + html_row(date="", goals="1")
        + html_row(
            date="2025-08-02<script>1</script>",
            team="<i>pl</i> <a>North</a>",
            match_report=link("", "x"),
        )
        + html_row(
            date="2025-08-03",
            match_report=link("/en/matches/noslash", "x"),
            goals="1<!-- c --></b>2",
        )
        + '<tr data-row><td data-stat="goals"/><td data-stat="goals">9</td><td data-stat="date">2025-08-04'
        + '<td data-stat="comp"><span data-stat="round">Week 1</span></tr><tr data-row></tr>'
        + match("m1", "2025-08-05")
        + '<tr data-row><td data-stat="date"><a href="/en/matches/m2/x">2025-08-06'
    )
    pages = [
        (f"{BASE_URL}/en/comps/1/League-Stats", first_league_html),
        (
            f"{BASE_URL}/en/comps/2/League-Stats",
            html_table("standings", html_row(team=link("/en/squads/n/North", "North"))),
        ),
        (f"{BASE_URL}/en/squads/n/North", north_html),
        (f"{BASE_URL}/en/squads/s/South", "<p>replaced at the same moment</p>"),
        (f"{BASE_URL}/en/squads/s/South", south_html),
        (f"{BASE_URL}/en/squads/s/South", "<p>stored late</p>", 1),
        (f"{BASE_URL}/en/squads/s/South", None, 20),
        (
            f"{BASE_URL}/en/squads/unlinked/x",
            html_table(
                "schedule",
                make_player_row("f6", "Stray"),
                make_fixture_row("2026-05-01"),
            ),
        ),
        (log_url("b2"), malformed_html),
        (
            log_url("b2", "2024-2025"),
            f"<!--\n{html_table('matchlogs_all', match('m1', '2025-05-01', '3'))}\xa0-->",
        ),
        (
            log_url("c3"),
            html_table(
                "matchlogs_all",
                match("m1", "2025-09-09", "1"),
                match("m1", "2025-08-05", "2"),
            ),
        ),
        (log_url("d4"), None),
        (
            log_url("e5"),
            html_table("matchlogs_all")
            + html_table("matchlogs_other", match("m9", "2025-08-09")),
        ),
        (
            f"{BASE_URL}/en/news/1",
            link("#top", "")
            + link("  ", "blank")
            + link("HTTP://x", "")
            + "<a>1 < 2</a>",
        ),
        (f"{BASE_URL}/en/news/2", ""),
    ]
    return [make_fetch(page_id, *page) for page_id, page in enumerate(pages, 1)]


def make_malformed_fetches(n_pages: int) -> list[dict]:
    """Generate fetch records for pages built from random HTML fragments with unbalanced tags."""
    raw_fragments = """
        <table id=matchlogs><tbody>|<TABLE ID='a schedule'><TBODY>|<table id="other">|</table>|</tbody>
        <tr data-row>|<tr data-row="1"><td data-stat=a>|<tr data-row class=thead>|<tr>|</tr>|</TR >
        <td data-stat="a">|<th data-stat='b'>|<td data-stat = "c" />|<img data-stat=d>|</td>|</th>
        <a href="/x?a=1&amp;b">|<a href=/y/>|<a title='<td> <!--' href="https://z">|<a>|<a href="">|</a>
        <div>|</div>|<b>|</b>|<br>|</br>|<!-- note -->|<script>"<!-- <div></td>"</script>|<!DOCTYPE html>
        one| two |&nbsp;|&lt;b&gt;|3 > 2|-->
    """
    fragments = [
        fragment
        for line in raw_fragments.strip().splitlines()
        for fragment in line.strip().split("|")
    ]
    rng = random.Random(13)

    def generate_html(n_fragments: int) -> str:
        return fragments[0] + "".join(rng.choices(fragments, k=n_fragments))

    def generate_page() -> str:
        comment_bodies = [
            generate_html(30).replace("<!-- note -->", "").replace("-->", "")
            for _ in range(2)
        ]
        return f"{generate_html(40)}<!--{comment_bodies[0]}-->{generate_html(40)}<!-- {comment_bodies[1]} -->"

    return [
        make_fetch(page_id, f"{BASE_URL}/en/news/{page_id}", generate_page())
        for page_id in range(n_pages)
    ]
