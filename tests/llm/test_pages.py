"""Operators on web pages, over small made-up pages."""

from __future__ import annotations

import gzip

import pytest

from signalframe.llm import html_blocks, page_text, url_templates, warc

PAGE = (
    "<html><head><title>t</title><script>var a='</p>'</script></head><body><nav><a>Menu</a></nav>"
    "<div class='ad'>Buy</div><article><h1>Title</h1><p>One &amp; <b>two\n three<br><p>Last<div id=comments>Me</div></article>"
    "<footer>f</footer>"
)
PLAIN = "<body><div>Site name</div><p>Text {0} of this page</p><p>More {0}</p><div>All pages say so</div>"
SCHEMA = "page_id long, url string, html string, text string, digest string"


@pytest.fixture(scope="module")
def pages(spark):
    rows = [(1, "http://a.org/x/1", PAGE), (2, None, None), (3, "nothing", ""), (4, "http://a.net/y", "<p>cut <b")]
    rows += [(10 + i, f"http://B.example.com/de/{i}?q#f", PLAIN.format(i)) for i in range(5)]
    rows += [(20, "http://b.org/fr/1", "é" * 100_000), (21, "http://b.org/fr/2", "é" * 100_000)]
    return spark.createDataFrame([(*r, None, "x") for r in rows], SCHEMA)


def test_main_text(spark, pages):
    got = {r["page_id"]: r["text"] for r in page_text.extract_text(pages).collect()}
    assert got[1] == "Title\n\nOne & two three\n\nLast"
    assert got[2] == got[3] == ""
    assert all(got[10 + i] == f"Text {i} of this page\n\nMore {i}" for i in range(5))
    assert got[20] == got[21] == "é" * 100_000  # a copy's text is not its site's template
    assert page_text.extract_text(spark.createDataFrame([], SCHEMA)).count() == 0


ARTICLE = "<p>One.</p><p>Two.</p>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<html><head><title>T</title><body><article>{}</article>", "{}"),  # a head without an end
        ("<div class='page has-sidebar'><article>{}</article></div>", "{}"),
        ("<form><article>{}</article></form>", "{}"),
        ("<article class='post comments-open'>{}</article>", "{}"),
        ("<article><h2 id='legal-notice'>L</h2>{}<section id='related-work'><p>R</p></section></article>", "L\n\n{}\n\nR"),
        ("<article><ul><li class='ad'>x<li>y</ul>{}</article>", "y\n\n{}"),
        ("<article><ul><li class='ad'>x<ul><li>z</ul></ul>{}</article>", "{}"),
        ("<div class='mainNav'>n</div>{}<div id='siteFooter'>f</div>", "{}"),
        ("<article>{}<section id='comments'><article>c</article></section></article><aside><article>a</article></aside>", "{}"),
    ],
)
def test_articles_in_valid_pages(html, text):
    blocks = html_blocks.page_blocks(html.format(ARTICLE))
    best = min(kind for _, kind in blocks)
    assert "\n\n".join(t for t, kind in blocks if kind == best) == text.format("One.\n\nTwo.")


def test_repeated_pages_are_archived_one_by_one(spark, tmp_path):
    long = "long " * 40_000
    rows = [(1, "http://a.org/", long), (1, "http://a.org/", long), (2, None, long), (3, None, "x")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{tmp_path}/a")
    got = sorted((r["page_id"], r["record_type"], r["refers_to"], len(r["payload"] or b"")) for r in warc.read_archives(spark, f"{tmp_path}/a").collect())
    assert got == [(1, "response", None, len(long))] * 2 + [(2, "revisit", 1, 0), (3, "response", None, 1)]


def test_archives_of_others_are_read(spark, tmp_path):
    """A record made up for the test, named by a UUID, beside one that holds no page."""
    block = b"HTTP/1.1 200 OK\r\n\r\nhello"
    head = b"WARC/1.1\r\nWARC-Type: %b\r\nWARC-Record-ID: <urn:uuid:12345678-0000-4000-8000-00000000000%b>\r\nWARC-Target-URI: http://a.org/\r\nContent-Length: %d\r\n\r\n"
    records = [head % (kind, number, len(block)) + block + b"\r\n\r\n" for kind, number in ((b"warcinfo", b"1"), (b"response", b"2"))]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (row,) = warc.read_archives(spark, str(tmp_path)).collect()
    assert (row["record_id"][-2], row["url"], row["page_id"], bytes(row["payload"])) == ("2", "http://a.org/", None, b"hello")


def test_archives_return_every_payload(pages, spark, tmp_path):
    warc.write_archives(pages, f"{tmp_path}/a")
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{tmp_path}/a").collect()}
    for row in pages.collect():
        found = got[row["page_id"]]
        if row["page_id"] == 21:
            assert (found["record_type"], found["refers_to"], found["payload"]) == ("revisit", 20, None)
        else:
            assert bytes(found["payload"]).decode() == (row["html"] or "")
    assert warc.http_payload(warc.HTTP_HEAD + warc.chunked(b"x" * 50_000)[:-9]) is None  # deliberately cut


def test_url_verdicts(spark, pages):
    labels = spark.createDataFrame([(10 + i, 0.0) for i in range(5)], "page_id long, good double")
    got = {r["page_id"]: r for r in url_templates.judge_urls(pages, labels, {"net/": "block", "org/fr/": "allow"}).collect()}
    assert (got[20]["rule"], got[20]["verdict"], got[4]["verdict"]) == ("org/fr/", "allow", "block")
    assert (got[10]["host"], got[10]["path"], got[10]["template"], got[10]["verdict"]) == ("b.example.com", "/de/0", "/de/*", "block")
    assert (got[2]["host"], got[3]["path"], got[2]["rule"]) == ("", "", None)
    none = url_templates.judge_urls(pages, labels.limit(0), url_templates.RULES)
    assert none.where("rule is null and verdict = 'block'").count() == 0


def test_url_templates_reach_the_last_segment(spark):
    rows = [(i, f"http://a.org/2024/05/12/{'news' if i % 2 else 'spam'}/{i}") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string")
    labels = spark.createDataFrame([(i, float(i % 2)) for i in range(100)], "page_id long, good double")
    got = {r["page_id"]: (r["template"], r["verdict"]) for r in url_templates.judge_urls(pages, labels, {"net/": "block"}).collect()}
    assert got[198] == ("/*/*/*/spam/*", "block")
    assert got[199] == ("/*/*/*/news/*", "allow")
