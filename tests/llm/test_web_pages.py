import gzip
import hashlib
import time
from datetime import datetime, timezone

import pytest

from walletlens.llm.pages import extract_main_text, main_text
from walletlens.llm.warc import page_records, read_archives, write_archives


def test_main_text_without_the_sites_boilerplate(spark):
    page = ("<html><head><title>t</title><style>p{{}}</style></head><body><nav><a>Home</a></nav>"
            "<div class='top'><p>Welcome to our site</p></div><div class='text'><h1>Story {0}</h1>"
            "<p>First &amp; \n best of {0}</p><p>More <b>on</b> {0}</p></div><footer>(c)</footer></body></html>")
    rows = [(k, f"https://site.example/{k}", page.format(k), "x") for k in range(30)]
    rows += [(90, None, None, "x"), (91, "https://b.example", "", "x"), (92, "odd", "<p>open <b>tags &lt;3", "x")]
    got = {r["page_id"]: r for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string, removed string")).collect()}
    assert all(got[k]["text"] == f"Story {k}\nFirst & best of {k}\nMore on {k}" for k in range(30))
    assert [got[k]["text"] for k in (90, 91, 92)] == ["", "", "open tags <3"]
    assert all(r["n_chars"] == len(r["text"]) for r in got.values())


def test_an_article_under_many_addresses_is_no_boilerplate(spark):
    page = ("<body><div class='top'><p>Welcome to us</p></div><p class='count'>Visit {0}</p>"
            "<div class='text'><h1>{1}</h1><p>{1} was told at the old mill by the river</p></div></body>")
    names = ["The flood" if k < 80 else f"Story {k}" for k in range(100)]
    rows = [(k, f"https://site.example/{k}", page.format(k, name)) for k, name in enumerate(names)]
    got = {r["page_id"]: r["text"] for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Visit {k}\n{name}\n{name} was told at the old mill by the river" for k, name in enumerate(names)}


@pytest.mark.parametrize("page", [
    "<body class='single-post has-sidebar'>{}</body>",
    "<article class='post tag-social'>{}</article>",
    "<main class='content no-banner'>{}</main>",
    "<div class='layout has-sidebar'><article>{}</article></div>",
    "<div class='content no-banner'>{}</div>",
    "<div class='sidebar-layout'><div class='share-price'>{}</div></div>",
    "<article><div class='widget'><h1>Story</h1></div><div class='widget'><p>It was a long day at the mill</p></div></article>",
])
def test_names_of_what_holds_the_article_do_not_remove_it(page):
    story = "<h1>Story</h1><p>It was a long day at the mill</p><div class='ad'>Buy</div>"
    assert main_text(page.format(story)) == "Story\nIt was a long day at the mill"


def test_comments_menus_and_sidebars_of_any_size_go():
    story = "<div class='text'><h1>Story</h1><p>It was a long day</p><p class='related-work'>Others say so too</p></div>"
    for name in ("comment-list", "site-menu", "sidebar", "left sidebar-box"):
        more = "".join(f"<p>Number {k} has much to say about that</p>" for k in range(50))
        for page in (f"{story}<div class='{name}'>{more}</div>", f"<section id='{name}'>{more}</section>{story}"):
            assert main_text(page) == "Story\nIt was a long day\nOthers say so too"


def test_unclosed_elements_and_stray_end_tags_take_time_in_proportion():
    def seconds(n):
        start = time.process_time()
        assert main_text("<div>a" * n + "</section>" * n).count("a") == n
        return time.process_time() - start

    seconds(1000)
    assert seconds(40_000) < 60 * max(seconds(2_000), 0.002)


def test_records_of_other_archives(spark, tmp_path):
    record = "WARC/1.0\r\nwarc-type: response\r\nWARC-Record-ID: <urn:page:{0}>\r\nContent-Length:{1}\r\n\r\nHTTP/1.1 200 OK\r\n\r\n{2}\r\n\r\n"
    bodies = ["one", "a WARC/1.0 and a WARC/1.1 record", ""]
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress("".join(
        record.format(k, 19 + len(body), body) for k, body in enumerate(bodies)).encode()))
    assert sorted(r["payload"] for r in read_archives(spark, str(tmp_path / "a.warc.gz")).collect()) == sorted(bodies)


def test_every_record_has_the_mandatory_fields(spark, tmp_path):
    path = str(tmp_path / "archives")
    pages = spark.createDataFrame([(1, "http://a", "x" * 200), (2, None, "x" * 200), (None, None, None)], "page_id long, url string, html string")
    write_archives(pages, path, datetime(2026, 3, 1, 12, tzinfo=timezone.utc))
    headers = [r["header"] for r in read_archives(spark, path).collect()]
    assert len(headers) == 3
    for name in ("WARC-Type: re", "WARC-Record-ID: <urn:", "WARC-Date: 2026-03-01T12:00:00Z", "Content-Length: "):
        assert all(name in header for header in headers)


def test_archives_give_back_every_payload(spark, tmp_path):
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:1>\r\nContent-Length: 5\r\n\r\nabcde\r\n\r\n"
    pages = {1: "é" * 60, 2: "é" * 60, 3: "short", 4: "short", 5: None, 6: "", 7: inner * 4, 8: inner + "WARC/1.1\r\n",
             9: "WARC/1.1\r\n" * 30, 10: "\r\n\r\n", 11: "é" * 60, 12: "long " * 200_000}
    path = str(tmp_path / "archives")
    write_archives(spark.createDataFrame([(k, f"http://a/{k}", v) for k, v in pages.items()],
                                         "page_id long, url string, html string").coalesce(2), path)
    records = read_archives(spark, path)
    payloads = {k: (v or "").encode() for k, v in pages.items()}
    first = {p: min(k for k, q in payloads.items() if q == p) for p in payloads.values()}
    want = {(k, len(p), hashlib.sha256(p).hexdigest(), *(("revisit", first[p]) if len(p) >= 100 and first[p] != k else ("response", None)))
            for k, p in payloads.items()}
    got = [tuple(r) for r in page_records(records).collect()]
    assert set(got) == want and len(got) == len(want)
