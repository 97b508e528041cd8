"""Operators on web pages: archive round trips and main text. All pages are made up."""

from __future__ import annotations

import hashlib
import io

import pytest

from paymart.llm import archive, main_text
from paymart.session import new_work_dir

SCHEMA = "page_id long, url string, html string, path string, digest int"


def test_archives_read_back_what_was_written(spark):
    large = "<p>é" * 400
    pages = [(1, "http://a.example/", large), (7, None, large), (3, "x\r\ny", large), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (None, "u", "")]
    table = spark.createDataFrame([(*p, "p", 1) for p in pages], SCHEMA)
    files = archive.write_archives(table, new_work_dir(spark, "archives"))
    found = archive.read_archives(files).collect()
    expected = {
        (i, len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(), *(("revisit", 7) if i in (1, 3) else ("response", None)))
        for i, _, h in pages
    }
    assert len(found) == len(pages) and {tuple(r) for r in found} == expected
    payloads = {r["page_id"]: r["payload"] for r in archive.read_archives(files, payloads=True).collect()}
    assert payloads == {i: None if i in (1, 3) else (h or "").encode() for i, _, h in pages}
    empty = archive.write_archives(table.limit(0), new_work_dir(spark, "archives"))
    assert archive.read_archives(empty).count() == 0


def test_a_damaged_payload_is_noticed():
    record = archive._record(1, "http://a.example/", b"<p>text", hashlib.sha1(b"<p>text").hexdigest(), None)
    (headers, block), = archive._records(io.BytesIO(record))
    assert archive._row(headers, block)[1:] == (7, hashlib.sha1(b"<p>text").hexdigest(), "response", None, b"<p>text")
    with pytest.raises(ValueError, match="damaged"):
        archive._row(headers, block.replace(b"text", b"next"))


PAGE = """<!DOCTYPE html><html><head><title>Title</title><script>var a = "</p>";</script></head><body>
<header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies</div>
<div class="post-12"><h1>A &amp; B</h1><p>First <b>pa</b>ra&shy;graph<br>goes   on.<p>{text}<form><input>Sign up</form>
<div class="ad">Buy now</div></div><section id="comments"><p>Great post!</p></section><aside>More</aside><footer>&copy; me</footer>"""


def test_article_is_taken_from_the_path_the_host_agrees_on(spark):
    long = "Long text of the article. " * 20
    short = PAGE.format(text="Short.")
    pages = [(i, f"https://Host.example/{i}", PAGE.format(text=long)) for i in range(4)]
    pages += [(10, "https://host.example/10", short), (11, None, short), (12, "https://host.example/", None), (13, "bad", "plain &lt; text")]
    found = {r["page_id"]: r for r in main_text.extract(spark.createDataFrame([(*p, "p", 1) for p in pages], SCHEMA)).collect()}
    assert len(found) == len(pages)
    assert found[0]["text"] == f"A & B First para­graph goes on. {long.strip()}"
    assert found[10]["text"] == found[11]["text"] == "A & B First para­graph goes on. Short."
    assert (found[12]["text"], found[12]["n_chars"]) == ("", 0)
    assert found[13]["text"] == "plain < text"


def texts_of(spark, pages: list[str]) -> list[str]:
    """Main texts of pages that each have a host of their own."""
    rows = [(i, f"http://host{i}.example/", html, "p", 1) for i, html in enumerate(pages)]
    return [r["text"] for r in main_text.extract(spark.createDataFrame(rows, SCHEMA)).orderBy("page_id").collect()]


def test_wrappers_named_after_other_parts_are_not_hidden(spark):
    text = "Long text of the article. " * 9
    article = f"<div class='post'><p>{text}</p></div>"
    pages = [
        f"<html><head><title>T</title></head><body class='no-sidebar comments-open'>{article}</body></html>",
        f"<body><div class='has-sidebar'>{article}</div><div class='sidebar'>More</div></body>",
        f"<body><form action='/'><div class='menu'>Menu</div>{article}</form></body>",
        f"<body><div class='widget'>{article}</div></body>",
        f"<html><head><title>T</title><meta charset='utf-8'><body>{article}</body></html>",
        f"<html><head><title>T</title>{article}</html>",
        f"<body><article><p>{text}</p></article><div id='comments'><p>{'I agree. ' * 99}</p></div></body>",
    ]
    assert texts_of(spark, pages) == [text.strip()] * len(pages)


def test_no_part_of_an_article_is_left_out(spark):
    body = "Long text of the article. " * 60
    half = "One half of it. " * 9
    pages = [
        f"<body><article><h1>Title</h1><p>Intro.</p><div class='body'><p>{body}</p></div></article></body>",
        f"<body><article><div class='top'><h1><a href='/'>Title</a></h1> Intro.</div><div class='body'><p>{body}</p></div></article></body>",
        f"<body><article><section class='a'>{half}</section><section class='b'>{half * 2}</section></article></body>",
        f"<body><nav><a href='/'>Home</a></nav><div class='menu'>Menu</div><div class='post'><p>{body}</p></div></body>",
    ]
    whole = f"Title Intro. {body.strip()}"
    assert texts_of(spark, pages) == [whole, whole, (half * 3).strip(), body.strip()]


def test_a_page_with_more_around_its_hosts_container_is_read_whole(spark):
    text = "Long text of the article. " * 9
    pages = [f"<article><div class='body'>{text}</div></article>"] * 3
    pages.append(f"<article><h1>Title</h1><div class='body'>{text}</div></article>")
    rows = [(i, "http://host.example/", html, "p", 1) for i, html in enumerate(pages)]
    found = main_text.extract(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r["page_id"]: r["text"] for r in found} == dict.fromkeys(range(3), text.strip()) | {3: f"Title {text.strip()}"}


def test_short_parts_around_a_long_article_stay(spark):
    body = "Long text of the article. " * 400
    pages = [
        f"<article><div class='lead'>Lead.</div><div class='body'><p>{body}</p></div><div class='note'>Note.</div></article>",
        f"<div class='post'><p>A short post.</p></div><div class='comments'><p>{'I agree. ' * 99}</p></div>",
        f"<div class='menu'>Menu</div><aside><p>{body}</p></aside>",
    ]
    assert texts_of(spark, pages) == [f"Lead. {body.strip()} Note.", "A short post.", body.strip()]
