"""Column expressions for page naming, link extraction and HTML rendering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    rlike,
    size,
    when,
)

from linkflow.functions.text import escape_regex

DEFAULT_PREFIX = "html-pages"

# Matches an anchor whose first attribute is a double-quoted href to a page; ``\s`` and ``\d`` are ASCII only.
LINK_PATTERN = r'(?i)<a\s+href="(\d+)\.html"'
ANCHOR_PATTERN = r"(?i)<a\s"

# Page template: the header, then filler text and an anchor for each link, then the footer.
PAGE_HEADER = "<!DOCTYPE html>\n<html>\n<body>\n"
FILLER_TEXT = (
    "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt ut labore et "
    "dolore magna aliqua. Ut enim ad\n"
    "minim veniam, quis nostrud exercitation ullamco laboris nisi ut aliquip ex ea commodo consequat. Duis "
    "aute irure dolor in reprehenderit in voluptate velit esse\n"
    "cillum dolore eu fugiat nulla pariatur. Excepteur sint occaecat cupidatat non proident, sunt in culpa "
    "qui officia deserunt mollit anim id est laborum."
)
LINK_MARKUP = '\n<p>\n<a HREF="{target}.html"> This is a link </a>\n<p>\n'
PAGE_FOOTER = "</body>\n</html>\n"


def normalize_prefix(prefix: str) -> str:
    """Return ``prefix`` with no leading slash and one trailing slash, or an empty string for the root."""
    trimmed = prefix.strip("/")
    return f"{trimmed}/" if trimmed else ""


def build_page_name(page_id: Column, prefix: str = "") -> Column:
    """Build the page name ``ID.html``, under ``prefix`` if one is given."""
    return concat(lit(normalize_prefix(prefix)), page_id.cast("string"), lit(".html"))


def parse_page_id(name: Column | str, prefix: str = "") -> Column:
    """Parse the id from a page name. Return null for non-canonical names such as ``007.html`` or ``old/7.html``."""
    pattern = rf"\A{escape_regex(normalize_prefix(prefix))}(0|[1-9]\d{{0,17}})\.html\z"
    return when(
        rlike(name, lit(pattern)), regexp_extract(name, pattern, 1).try_cast("long")
    )


def extract_raw_link_ids(html: Column | str) -> Column:
    """Extract each link's target id as an unparsed digit string, in document order."""
    return regexp_extract_all(html, lit(LINK_PATTERN), 1)


def extract_link_targets(html: Column | str) -> Column:
    """Extract each link's target id, in document order. Ids that overflow 64 bits become null."""
    return extract_raw_link_ids(html).try_cast("array<long>")


def render_page_html(targets: Column, filler: str = FILLER_TEXT) -> Column:
    """Render an HTML page that links to ``targets`` in the given order."""
    link_prefix, link_suffix = LINK_MARKUP.split("{target}")
    joined_targets = array_join(
        targets.cast("array<string>"), link_suffix + filler + link_prefix
    )
    page_html = concat(
        lit(PAGE_HEADER + filler + link_prefix),
        joined_targets,
        lit(link_suffix + PAGE_FOOTER),
    )
    return when(size(targets) > 0, page_html).otherwise(PAGE_HEADER + PAGE_FOOTER)
