from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfmart.llm.boilerplate import drop_site_boilerplate, host, html_lines


def plain_repeats(rows, ratio, place_ratio, least):
    """What each page's site repeats, by plain loops."""
    totals, on, at, reach = Counter(), Counter(), Counter(), Counter()
    for _, site, lines in rows:
        totals[site] += 1
        on.update((site, line) for line in set(lines or []))
        for i, line in enumerate(lines or []):
            at.update([(site, i, line), (site, i - len(lines), line)])
    for (site, place, _), n in at.items():
        reach[site, place, "all"] += n
        reach[site, place, "recurring"] += n if n >= least else 0

    def taking_turns(site, place, line):
        return at[site, place, line] >= least and reach[site, place, "recurring"] > place_ratio * reach[site, place, "all"]

    return [[line for i, line in enumerate(lines or []) if site and (
        on[site, line] >= max(least, ratio * totals[site] + 1e-9)
        or taking_turns(site, i, line) or taking_turns(site, i - len(lines), line))] for _, site, lines in rows]


@pytest.mark.parametrize("place_ratio", [0.5, 1.0])
def test_lines_match_a_plain_count(spark, place_ratio):
    rows = [(i, ["a.example", "b.example", None][i % 3], ["menu", f"own {i}", "menu", f"shared {i % 8}", "footer" if i % 2 else ""])
            for i in range(90)] + [(100, "one.example", ["menu", "text"]), (101, "a.example", None), (102, "a.example", [])]
    pages = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    found = {r.page_id: r for r in drop_site_boilerplate(pages, "page_id", "host", "lines", 0.2, place_ratio, 3).collect()}
    assert len(found) == len(rows)
    for (page, _, lines), repeated in zip(rows, plain_repeats(rows, 0.2, place_ratio, 3)):
        assert found[page].dropped == repeated
        assert found[page].lines == [x for x in lines or [] if x not in repeated]
    assert drop_site_boilerplate(pages.where("false"), "page_id", "host", "lines").count() == 0


def test_sites_of_all_sizes_lose_the_same_kinds_of_line(spark):
    rows = []
    for size in (30, 300, 3000):
        for i in range(size):
            body = [f"own {i} {k}" for k in range(14 + i % 5)]
            if i % (size // 3) == 1:
                body.insert(13, "a sentence that three pages share")
            rows.append((i, f"{size}.example", ["menu", f"section {i % (size // 5)}", *body, f"footer {i // 5}"]))
    pages = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    for r in drop_site_boilerplate(pages, "page_id", "host", "lines").collect():
        assert r.dropped == ["menu", f"section {r.page_id % (r.host_pages // 5)}", f"footer {r.page_id // 5}"]


def test_repeated_ids_long_pages_and_clashing_names(spark):
    long_page = [f"line {i}" for i in range(50_000)]
    rows = [(1, "a.example", ["menu", f"own {i}"], "x", "y", "z") for i in range(4)] + [
        (None, "a.example", ["menu", *long_page], None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, host string, lines array<string>, row string, hashes string, frequent string")
    found = drop_site_boilerplate(pages, "page_id", "host", "lines").collect()
    assert sorted((r.page_id or 0, len(r.lines), r.dropped) for r in found) == [(0, 50_000, ["menu"])] + [(1, 1, ["menu"])] * 4


def test_visible_lines_and_hosts(spark):
    html = ("<html><head><title>T &amp; U</title><script>var a = '<p>no</p>';</script></head><!-- no\n --><body><ul><li>one"
            "<li><a href='x'>two</a> more</ul>\n<p>a\nb<br/>&lt;c&gt;<p> </body>")
    table = spark.createDataFrame([(html, "HTTP://me@WWW.Site.example:80/a?b"), (None, None), ("", "no address")], "html string, url string")
    rows = table.select(html_lines(F.col("html")).alias("lines"), host(F.col("url")).alias("host")).collect()
    assert rows[0].lines == ["T & U", "one", "two more", "a b", "<c>"] and rows[0].host == "www.site.example"
    assert [(r.lines, r.host) for r in rows[1:]] == [([], None), ([], None)]


def test_sections_and_rotating_footers_of_a_large_site(spark):
    rows = [(i, "large.example", [f"menu {i % 40}", f"own {i}", f"twice {i // 2}", f"footer {i % 60}"]) for i in range(1200)]
    pages = spark.createDataFrame(rows, "page_id long, host string, lines array<string>")
    for r in drop_site_boilerplate(pages, "page_id", "host", "lines").collect():
        assert r.dropped == [f"menu {r.page_id % 40}", f"footer {r.page_id % 60}"]
        assert r.lines == [f"own {r.page_id}", f"twice {r.page_id // 2}"]
