"""Parse HTML into tables and links on the executors.

Spark's string functions cannot handle nested elements, so nesting is resolved here, one page at a
time. The operators decide which tables, rows and links to keep.
"""

import re
import sys
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import partial
from html import unescape
from typing import NamedTuple

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, udf
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from formcast.functions.markup import (
    CODE_TAGS,
    CONTENT_MARKERS,
    END_OF_PAGE,
    TAG_OR_CODE,
)
from formcast.schemas import schema_of

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MARKUP_PATTERN = re.compile(
    rf"(<(?:{TAG_OR_CODE}|!--.*?(?:-->|{END_OF_PAGE})|[!?][^<>]*+>))", re.DOTALL
)
_TAG_NAME_PATTERN = re.compile(r"</?([a-zA-Z][^\s/>]*)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)
# Matches numeric entities that may exceed Python's int conversion limit. They are invalid code points anyway.
_OVERSIZED_ENTITY_PATTERN = re.compile("&#[0-9]{640,};?")
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# CSS classes of repeated header rows and of placeholders for omitted rows.
_SKIPPED_ROW_CLASSES = frozenset({"thead", "partial_table"})
_MAX_CACHED_TAGS = 20_000

_LINK_SCHEMA = schema_of("text", "href")
_TABLE_SCHEMA = schema_of(
    "table_id", ("rows", ArrayType(MapType(StringType(), _LINK_SCHEMA)))
)


class PageExtractor(NamedTuple):
    """An output column and the function that extracts its value from a page."""

    field: StructField
    read: Callable[["_Page"], list]


def tables(id_markers: Sequence[str]) -> PageExtractor:
    """Build the `tables` extractor, which returns tables whose ID contains a marker, with their data rows.

    Each row maps a `data-stat` value to the `text` and `href` of the first element with that value.
    """
    return PageExtractor(
        StructField("tables", ArrayType(_TABLE_SCHEMA)),
        partial(_tables, id_markers=id_markers),
    )


def cell_links(cell_tags: Sequence[str], stat: str) -> PageExtractor:
    """Build the `cell_links` extractor, which returns the links in each table row's first cell for `stat`."""
    field = StructField("cell_links", ArrayType(ArrayType(_LINK_SCHEMA)))
    return PageExtractor(
        field, partial(_extract_cell_links, cell_tags=cell_tags, stat=stat)
    )


def hrefs() -> PageExtractor:
    """Build the `hrefs` extractor, which returns all non-empty link targets."""
    return PageExtractor(StructField("hrefs", ArrayType(StringType())), _extract_hrefs)


def read_pages(pages: DataFrame, *parts: PageExtractor) -> DataFrame:
    """Replace the `html` column with one column per extractor, tokenizing each page only once."""
    tag_cache = _TagCache()

    def read_page(html: str | None) -> list:
        page = _Page(html or "", tag_cache)
        return [extractor.read(page) for extractor in parts]

    # Disable Arrow to keep batches small: a hundred pages at a time rather than thousands.
    read_page_udf = udf(
        read_page, StructType([extractor.field for extractor in parts]), useArrow=False
    )
    # Mark the UDF nondeterministic so the optimizer cannot copy it into a filter and parse each page twice.
    extracted = read_page_udf.asNondeterministic()(make_valid_utf8("html"))
    return pages.withColumn("_parts", extracted).select(
        *pages.drop("html").columns, "_parts.*"
    )


class _TagCache(dict):
    """A cache of markup to (name, attributes, depth_delta). Most tags repeat, so this avoids reparsing.

    The depth delta is 1 for a tag that opens an element, -1 for a closing tag, and 0 otherwise.
    The number of distinct links is unbounded, so the cache is cleared when full.
    """

    def __missing__(self, markup: str) -> tuple[str, dict[str, str], int]:
        name_match = _TAG_NAME_PATTERN.match(markup) if markup.endswith(">") else None
        name = name_match[1].lower() if name_match else ""
        if not name or name in CODE_TAGS:
            return "", {}, 0
        attributes, depth_delta = {}, -1
        if not markup.startswith("</"):
            end = name_match.end()
            for match in _ATTRIBUTE_PATTERN.finditer(markup, end):
                attributes[match[1].lower()] = unescape(
                    match[2] or match[3] or match[4] or ""
                )
                end = match.end()
            depth_delta = 0 if name in _VOID_TAGS or markup.endswith("/>", end) else 1
        if len(self) >= _MAX_CACHED_TAGS:
            self.clear()
        self[markup] = name, attributes, depth_delta
        return name, attributes, depth_delta


class _Page:
    """A page's tags in document order, with commented-out content last.

    An element is identified by the index of its start tag.
    """

    def __init__(self, html: str, tag_cache: _TagCache):
        self._tags, self._texts, self._ends = [], [], {}
        self._by_name = defaultdict(list)
        visible_tokens = _MARKUP_PATTERN.split(
            _OVERSIZED_ENTITY_PATTERN.sub("\ufffd", html)
        )[1:]
        comment_tokens = []
        for comment in [markup for markup in visible_tokens[::2] if markup[1] == "!"]:
            if comment.endswith("-->") and any(
                marker in comment for marker in CONTENT_MARKERS
            ):
                comment_tokens += ["", *_MARKUP_PATTERN.split(comment[4:-3])]
        for tokens in (visible_tokens, comment_tokens):
            self._append(list(map(tag_cache.__getitem__, tokens[::2])), tokens[1::2])

    def _append(self, tags: list[tuple], texts: list[str]) -> None:
        """Append tags and the text following each. An unclosed element ends where its parent ends."""
        ends, by_name = self._ends, self._by_name
        stack, depth = [], defaultdict(int)
        for index, (name, _, depth_delta) in enumerate(tags, len(self._tags)):
            if depth_delta >= 0:
                by_name[name].append(index)
                if depth_delta:
                    stack.append((index, name))
                    depth[name] += 1
            elif depth[name]:
                closed_name = None
                while closed_name != name:
                    element, closed_name = stack.pop()
                    ends[element] = index
                    depth[closed_name] -= 1
        self._tags += tags
        self._texts += texts
        ends.update((element, len(self._tags)) for element, _ in stack)

    def attribute(self, element: int, name: str) -> str | None:
        return self._tags[element][1].get(name)

    def find(self, name: str, parent: int | None = None) -> list[int]:
        """Return the elements with this tag name, limited to descendants of `parent` if given."""
        elements = self._by_name[name]
        if parent is None:
            return elements
        return elements[
            bisect(elements, parent) : bisect(
                elements, self._ends.get(parent, parent) - 1
            )
        ]

    def stats(self, parent: int) -> dict[int, str]:
        """Map each descendant of `parent` that has a `data-stat` attribute to its value."""
        descendants = enumerate(
            self._tags[parent + 1 : self._ends.get(parent, parent)], parent + 1
        )
        return {
            index: attrs["data-stat"]
            for index, (_, attrs, _) in descendants
            if "data-stat" in attrs
        }

    def text(self, element: int) -> str | None:
        fragments = self._texts[element : self._ends.get(element, element)]
        return "".join([unescape(fragment).strip() for fragment in fragments]) or None

    def link(self, element: int) -> tuple[str | None, str | None]:
        return self.text(element), self.attribute(element, "href") or None

    def content(self, cell: int) -> tuple[str | None, str | None]:
        """Return the text and href of a cell's first link, falling back to the cell's own text."""
        if self._ends.get(cell) == cell + 1:
            return unescape(self._texts[cell]).strip() or None, None
        links = self.find("a", cell)
        return self.link(links[0]) if links else (self.text(cell), None)


def _tables(page: _Page, id_markers: Sequence[str]) -> list:
    data_rows = {
        row
        for body in page.find("tbody")
        for row in page.find("tr", body)
        if page.attribute(row, "data-row") is not None
        and _SKIPPED_ROW_CLASSES.isdisjoint(
            (page.attribute(row, "class") or "").split()
        )
    }
    return [
        (
            table_id,
            [
                _extract_cells(page, row)
                for row in page.find("tr", table)
                if row in data_rows
            ],
        )
        for table in page.find("table")
        if (table_id := page.attribute(table, "id"))
        and any(marker in table_id for marker in id_markers)
    ]


def _extract_cells(page: _Page, row: int) -> dict:
    first_cells = {stat: cell for cell, stat in reversed(page.stats(row).items())}
    return {stat: page.content(cell) for stat, cell in first_cells.items()}


def _extract_cell_links(page: _Page, cell_tags: Sequence[str], stat: str) -> list:
    rows = []
    for row in page.find("tr"):
        cells = (cell for name in cell_tags for cell in page.find(name, row))
        if matching_cells := [
            cell for cell in cells if page.attribute(cell, "data-stat") == stat
        ]:
            rows.append(
                [page.link(link) for link in page.find("a", min(matching_cells))]
            )
    return rows


def _extract_hrefs(page: _Page) -> list[str]:
    return [href for link in page.find("a") if (href := page.attribute(link, "href"))]
