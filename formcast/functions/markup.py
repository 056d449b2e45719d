"""HTML markup patterns and extraction of content embedded in HTML comments.

The regexes behave the same in Java and Python, so the page parser reuses them.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract_all, transform

from formcast.functions.links import strip

# An HTML comment that contains one of these is treated as page content.
CONTENT_MARKERS = ("<table", "<div")
# Elements whose content is code, not text or markup.
CODE_TAGS = ("script", "style")

END_OF_PAGE = "(?!.)"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))*+"""
_CODE_ELEMENTS = "|".join(
    rf"{name}(?=[\s/>]){_ATTRIBUTES}>.*?(?:</{name}\s*+>|{END_OF_PAGE})"
    for name in CODE_TAGS
)
# Matches a single tag or a whole code element after its '<'. Comment delimiters inside are ignored.
TAG_OR_CODE = rf"/[a-zA-Z]{_ATTRIBUTES}>?|(?i:{_CODE_ELEMENTS})|[a-zA-Z]{_ATTRIBUTES}>?"

_UP_TO_NEXT_COMMENT = (
    rf"(?s)(?:[^<]++|<(?:{TAG_OR_CODE}|(?!!--)))*+(?:<!--(.*?)-->|.*+)"
)


def extract_commented_blocks(html: Column | str) -> Column:
    """Return the trimmed bodies of closed HTML comments that contain page content, in document order."""

    def has_content_marker(body: Column) -> Column:
        return reduce(
            operator.or_, [body.contains(marker) for marker in CONTENT_MARKERS]
        )

    bodies = regexp_extract_all(html, lit(_UP_TO_NEXT_COMMENT), 1)
    return transform(F.filter(bodies, has_content_marker), strip)
