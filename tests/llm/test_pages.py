"""Main texts and archive records of small pages made up for the test."""

import gzip
import math
import random
import zlib
from collections import Counter

from stayflow.llm.html_blocks import text_blocks
from stayflow.llm.site_style import extract_main_text, shown_as_article
from stayflow.llm.warc import build_record, derive, derive_records, digest, field, split_headers


def test_blocks_decode_and_join():
    page = """<html><title>no</title><script>var t="</p><b>";</script><!-- <p>no --><p class=x>A &amp; b<br>c<p>d <i>e</i>f &lt;g&gt; 1 < 2<li>h<li>i</ul>j<p title="a>b">k"""
    assert [b.text for b in text_blocks(page)] == ["A & b c", "d ef <g> 1 < 2", "h", "i", "j", "k"]
    assert text_blocks("") == [] and text_blocks("<p") == [] and [b.text for b in text_blocks("plain")] == ["plain"]


def test_stray_quotes_hide_no_text():
    shown = lambda page: [b.text for b in text_blocks(page)]
    assert shown("""<p class="a"">Hello</p><p class="b"">World</p>""") == ["Hello", "World"]
    assert shown("<p title=it's>One</p><p>Two</p><p title=it's>Three") == ["One", "Two", "Three"]
    assert shown("""<p title = "a > b" id='c>d'>One<p "x>Two<p title="open>Three""") == ["One", "Two", "Three"]


def test_main_text(spark):
    def page(i):
        return (f"<body><nav><a>Menu {i}</a></nav><div class='site-notice'>Hi {i}</div><article><h1>Title {i}</h1><p>Text\n {i} &eacute;</p><div class='x'>Call us now</div>"
                f"<section id=comments><p>first! {i}</p></section><form>mail {i}</form></article><div>Other {i}</div><footer>(c) {i}</footer>")
    rows = [(i, "http://a.example/p", page(i), "x") for i in range(20)]
    rows += [(20, "http://b.example", "<p>One</p><ul><li><a href=x>link</a></ul><p>two", "x"), (21, None, None, None), (22, "odd", "", None), (24, "http://b.example", "<a>x</a><hr><a>y</a><hr>z", None), (23, None, "<main>m</main>", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    out = {r.page_id: r for r in extract_main_text(pages).collect()}
    assert all(out[i].text == f"Title {i}\n\nText {i} é" for i in range(20))
    assert [out[i].text for i in (20, 21, 22, 23)] == ["One\n\ntwo", "", "", "m"]
    assert out[20].n_chars == 8 and len(out) == 25 and out[24].text == "z"
    assert extract_main_text(pages.limit(0)).count() == 0


def test_copies_do_not_cost_article_text(spark):
    page = lambda i: f"<article><h1>Title {i}</h1><p>Text {i}</p><div>Call us now</div></article>"
    rows = [(i, "http://a.example/p", page(max(i, 300))) for i in range(320)] + [(400 + i, "http://b.example/p", page(1)) for i in range(6)]
    out = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(out[i] == f"Title {max(i, 300)}\n\nText {max(i, 300)}" for i in range(320))
    assert all(out[400 + i] == "Title 1\n\nText 1\n\nCall us now" for i in range(6))


def test_menus_are_known_by_their_entropy(spark):
    """Lists of links go if their layouts have little entropy over the site, by a plain count; other text stays."""
    rng = random.Random(5)
    for varied in (0.0, 0.02, 0.3, 1.0):  # share of pages whose list has a length of its own
        lengths = [rng.randrange(2, 40) if rng.random() < varied else 6 for _ in range(60)]
        pages = [f"<main><h1><a>Title {i}</a></h1><p>Text {i}</p><ul class=q7>" + "".join(f"<li><a href=x>link {i} {j}</a>" for j in range(n)) + "</ul></main>"
                 for i, n in enumerate(lengths)]
        entropy = -sum(c / 60 * math.log(c / 60, 60) for c in Counter(lengths).values())
        rows = [(i, "http://a.example/p", page) for i, page in enumerate(pages)]
        for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect():
            links = [f"link {r.page_id} {j}" for j in range(lengths[r.page_id])]
            assert r.text.split("\n\n") == [f"Title {r.page_id}", f"Text {r.page_id}"] + (links if entropy >= 0.1 else []), varied


def test_names_of_layouts_and_topics_hide_nothing():
    def shown(page):
        blocks = text_blocks(page)
        return [b.text for b, main in zip(blocks, shown_as_article(blocks)) if main]

    for page in ("<div class='layout has-sidebar'><article><p>Text</article></div>", "<main class='site-main no-sidebar'><p>Text</main>",
                 "<article class='post category-social tag-search'><p>Text</article>", "<div class='sidebar'><main class='search'><p>Text</main></div>",
                 "<div class='layout has-sidebar'><p>Text</div>", "<main><article class='tag-search'><p>Text</article></main>"):
        assert shown(page + "<div class='site-footer'>Imprint</div>") == ["Text"], page
    assert shown("<main><p>Text<div id='comments' class='comments-area'><article class='comment'>First!</article></div></main>") == ["Text"]


def test_compressed_bodies():
    def derived(encoding, body):
        http = f"HTTP/1.1 200 OK\r\nContent-Encoding: {encoding}\r\n\r\n".encode() + body
        rows = derive(build_record([("WARC-Type", "response"), ("WARC-Record-ID", "<urn:a>")], http))
        assert rows[0][2] == "metadata" and rows[0][5] is None and len(rows) == 2
        return rows[1][5] or split_headers(rows[1][4])[2].decode().strip()

    two_parts = gzip.compress(b"<p>first") + gzip.compress(b" second")
    assert derived("gzip", two_parts) == "first second"
    assert derived("deflate, gzip", gzip.compress(zlib.compress(b"<p>twice"))) == "twice"
    assert derived("identity", b"<p>plain") == "plain"
    assert derived("br", b"\x0b\x02\x80<p>x\x03") == "unknown content encoding: br"
    assert derived("gzip", two_parts[:-12]) == "compressed body is cut off"


def test_archive_records(spark):
    def response(name, http, body, **more):
        headers = {"WARC-Type": "response", "WARC-Record-ID": f"<urn:{name}>", "WARC-Target-URI": f"http://{name}/", "WARC-Date": "2026-01-01T00:00:00Z", **more}
        return build_record(list(headers.items()), http.encode() + b"\r\n\r\n" + body)

    html = "<p>caf\xe9</p><p>two".encode("latin-1")
    packed = zlib.compress(b"<p>zipped")
    rows = [response("a", "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-Long: a\r\n b", html, **{"WARC-Payload-Digest": digest(html)}),
            response("b", "HTTP/1.1 404 No\r\nContent-Encoding: deflate", packed, **{"WARC-Payload-Digest": "sha1:WRONG"}),
            response("c", "HTTP/1.1 200 OK\r\nContent-Type: image/png", b"\x89PNG"), response("d", "HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked", b"3\r\n<p>\r\n2\r\nhi\r\n0\r\n\r\n"),
            build_record([("WARC-Type", "request"), ("WARC-Record-ID", "<urn:e>")], b""), None, b"junk", response("f", "HTTP/1.1 200 OK", b"long" * 9)[:-30]]
    records = spark.createDataFrame([(bytearray(r) if r is not None else None, "x") for r in rows], "record binary, problem string")
    out = derive_records(records).collect()
    assert sum(r.problem is not None and r.record is None for r in out) == 3
    found = {(r.refers_to, r.warc_type): split_headers(bytes(r.record)) for r in out if r.record}
    assert set(found) == {(f"<urn:{x}>", t) for x in "abd" for t in ("metadata", "conversion")} | {("<urn:c>", "metadata")}
    for (source, _), (_, headers, block) in found.items():
        size = int(field(headers, "Content-Length"))
        assert block[size:] == b"\r\n\r\n" and field(headers, "WARC-Block-Digest") == digest(block[:size]) and field(headers, "WARC-Refers-To") == source
    assert [found[f"<urn:{x}>", "conversion"][2].decode().strip() for x in "abd"] == ["café\ntwo", "zipped", "hi"]
    notes = found["<urn:a>", "metadata"][2].decode()
    assert "digest-valid: true" in notes and "source-header-X-Long: a b" in notes and "digest-valid: false" in found["<urn:b>", "metadata"][2].decode()
    assert derive_records(records.limit(0)).count() == 0
