"""Drop the lines that a site repeats on many of its pages.

A menu or a footer is frequent on its own site, not in the whole crawl.  So lines
are counted per host: the pages of a host that hold a line, divided by the pages of
that host.

The share alone decides for menus and footers that all pages have.  Section menus, and
footers and ads that take turns, are each on few pages of a large site, but at a fixed
place of the page: the eighth line, say, or the last.  So the lines at one place are also
judged together.  Where most pages of a host have a line that recurs at that place, the
place belongs to the layout, and its recurring lines are boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.session import materialize

# Share of a host's pages above which a line is boilerplate, and above which the recurring
# lines of one place are.
MAX_RATIO = 0.1
MAX_PLACE_RATIO = 0.5
# Pages that a line must be on to recur at all.
LEAST_PAGES = 3
# Lines from the top and from the bottom of a page whose places are looked at.
EDGE_LINES = 12

_UNSEEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"
_BREAKS = (r"(?i)</?(address|article|aside|blockquote|body|br|dd|div|dl|dt|figure|footer|form|h[1-6]|head|header|hr|html"
           r"|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>")
_ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&"))


def host(url: Column) -> Column:
    """Host name of ``url`` in lower case, without user or port; null if there is none."""
    found = F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.when(found != "", F.lower(found))


def html_lines(html: Column) -> Column:
    """Visible lines of ``html``: one for each block of text, trimmed, none of them blank.
    Null has no lines."""
    text = F.regexp_replace(F.regexp_replace(F.coalesce(html, F.lit("")), _UNSEEN, " "), r"\s+", " ")
    text = F.regexp_replace(F.regexp_replace(text, _BREAKS, "\n"), "<[^>]*>", "")
    for entity, char in _ENTITIES:
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _edge_lines() -> Column:
    """Place and hash of the first and last lines: 1, 2, ... from the top, -1, -2, ... from the bottom."""
    top = F.transform(F.slice("hashes", 1, EDGE_LINES), lambda h, i: F.struct((i + 1).alias("place"), h.alias("hash")))
    bottom = F.transform(F.slice(F.reverse("hashes"), 1, EDGE_LINES), lambda h, i: F.struct((-i - 1).alias("place"), h.alias("hash")))
    return F.concat(top, bottom)


def drop_site_boilerplate(pages: DataFrame, id_col: str, host_col: str, lines_col: str, max_ratio: float = MAX_RATIO,
                          max_place_ratio: float = MAX_PLACE_RATIO, least_pages: int = LEAST_PAGES) -> DataFrame:
    """Split the lines of each page in what is its own and what its site repeats.

    A line recurs if at least ``least_pages`` pages of the host hold it.  A recurring line is
    boilerplate if its share of the host's pages is above ``max_ratio``.  At a place near the
    top or bottom, lines that recur at that place are boilerplate if together they are on more
    than ``max_place_ratio`` of the host's pages that reach so far.

    Returns ``id_col``, ``host``, ``host_pages``, ``lines`` (those kept, in order) and
    ``dropped``, one row for each input row, also where ids repeat or are null.  A page counts
    a line once.  Pages without a host keep all lines.  A null array has no lines.  Other
    columns of ``pages`` are left out, whatever their names.

    Lines are compared by a 64-bit hash.  A host can't have more lines above ``max_ratio`` than
    an average page has lines, divided by ``max_ratio``, so they travel as one array per host.
    Recurring lines of a place have no such bound and are joined line by line; each of them is on
    a small share of the host's pages, as the frequent ones have gone before.
    """
    rows = materialize(
        pages.select(F.col(id_col).alias("id"), F.col(host_col).alias("host"),
                     F.coalesce(F.col(lines_col), F.array().cast("array<string>")).alias("lines"))
             .select("*", F.monotonically_increasing_id().alias("row"), F.transform("lines", lambda line: F.xxhash64(line)).alias("hashes")),
        "page-lines")
    hosted = rows.where("host is not null")
    totals = hosted.groupBy("host").agg(F.count(F.lit(1)).alias("host_pages"))
    counts = (hosted.select("host", F.explode(F.array_distinct("hashes")).alias("hash"))
                    .groupBy("host", "hash").agg(F.count(F.lit(1)).alias("n")))
    frequent = (counts.where(F.col("n") >= least_pages).join(totals, "host")
                      .where(F.col("n") > F.col("host_pages") * max_ratio)
                      .groupBy("host").agg(F.collect_set("hash").alias("frequent")))

    at_places = materialize(
        hosted.select("host", F.explode(_edge_lines()).alias("edge")).groupBy("host", "edge").agg(F.count(F.lit(1)).alias("n"))
              .select("host", "edge", "n"), "page-places")
    recurs = F.col("n") >= least_pages
    layout = (at_places.groupBy("host", F.col("edge.place").alias("place"))
                       .agg(F.sum(F.when(recurs, F.col("n")).otherwise(0)).alias("recurring"), F.sum("n").alias("reach"))
                       .where(F.col("recurring") > F.col("reach") * max_place_ratio)
                       .groupBy("host").agg(F.collect_set("place").alias("layout")))
    sites = materialize(
        totals.join(frequent, "host", "left").join(layout, "host", "left")
              .select("host", "host_pages", F.coalesce("frequent", F.array().cast("array<bigint>")).alias("frequent"),
                      F.coalesce("layout", F.array().cast("array<int>")).alias("layout")), "site-lines")

    rare = (hosted.select("row", "host", _edge_lines().alias("edges")).join(sites, "host")
                  .select("row", "host", F.explode(F.filter("edges", lambda e: F.array_contains("layout", e["place"])
                                                            & ~F.array_contains("frequent", e["hash"]))).alias("edge")))
    taking_turns = (rare.join(at_places.where(recurs), ["host", "edge"])
                        .groupBy("row").agg(F.collect_set("edge.place").alias("places")))

    def repeated(i: Column) -> Column:
        return F.coalesce(F.array_contains("frequent", F.get("hashes", i)), F.lit(False)) | F.coalesce(
            F.array_contains("places", i + 1) | F.array_contains("places", i - F.size("hashes")), F.lit(False))

    return rows.join(taking_turns, "row", "left").join(sites, "host", "left").select(
        F.col("id").alias(id_col), "host", F.coalesce("host_pages", F.lit(0)).cast("long").alias("host_pages"),
        F.filter("lines", lambda line, i: ~repeated(i)).alias("lines"), F.filter("lines", lambda line, i: repeated(i)).alias("dropped"))
