"""Main text of pages. The pages are made up for the tests, but for those of the tables."""

import html
import re

import pytest

from batchlens.llm import main_text

PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{margin:0}</style>
<script>document.write("<article><p>nor this</p></article>")</script></head>
<body class="with-sidebar ad-free"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a><li>News</ul></nav>
<div class="cookie-notice">We use cookies</div>
<div class="layout has-sidebar"><article class="post"><header><h1>Fish &amp; chips</h1></header>
<p>First&nbsp;line<br>second   <b>bold</b>ly <!-- hidden --> said &lt;b&gt; &#233;&#x4e16;
<p>Next <span class="ad">Buy!</span>one
<ul><li>a<ul><li>a1</li></ul><li>b</ul>
<table><tr><td>x<td>y<tr><td>z</table>
<form><p>Sign up</p></form><aside>Aside</aside><div id="comments"><article class="comment">First!</article></div>
tail < 5</article><div class="sidebar"><p>Popular</p></div></div><footer>&copy; 2020</footer></body></html>"""


def test_an_article_is_its_text_without_the_rest():
    blocks, article = main_text.page_blocks(PAGE)
    assert article
    assert blocks == ["Fish & chips", "First line second boldly said <b> é世", "Next one", "a", "a1", "b", "x y", "z", "tail < 5"]
    assert main_text.page_blocks(None) == ([], False)
    assert main_text.page_blocks("just words") == (["just words"], False)
    assert main_text.page_blocks("<article><p>cut off in the mid") == (["cut off in the mid"], True)


def test_very_long_pages_and_deep_nesting():
    text = "word " * 400_000
    assert main_text.page_blocks(f"<article><p>{text}</p></article>") == ([text.strip()], True)
    assert main_text.page_blocks("<article>" + "<div><b>" * 20_000 + "<p>in" + "</div>" * 20_000)[0] == ["in"]


def covered_words(pages, length):
    """Words of each page in a run of ``length`` words that a different page has, too."""
    out = []
    for own in pages:
        others = {tuple(p[i:i + length]) for p in pages if p != own for i in range(len(p) - length + 1)}
        hit = {i + k for i in range(len(own) - length + 1) if tuple(own[i:i + length]) in others for k in range(length)}
        out.append([w for i, w in enumerate(own) if i not in hit])
    return out


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    bar = "<div>home about the whole team</div><div>contact us today or call</div>"
    own = ["<p>one fish two fish</p>", "<p>red fish blue fish contact us</p>", "<p>old fish</p><p>new fish</p>"]
    pages = [f"<body>{bar}{text}</body>" for text in own]
    rows = [(i, f"http://Fish.example/{i}", p, "x", 1) for i, p in enumerate(pages)]
    rows += [(10, "http://fish.example/copy", pages[0], "x", 1), (11, "http://other.example/", pages[0], "x", 1),
             (12, None, pages[0], "x", 1), (13, "http://fish.example/", None, "x", 1), (13, "http://fish.example/", "", "x", 1)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, page int").repartition(3)
    found = main_text.extract_text(table, long=5)
    assert found.columns == ["page_id", "url", "page", "text"]
    got = sorted((r.page_id, r.text) for r in found.collect())
    words = [re.sub("<[^>]*>", " ", p).split() for p in pages]
    left = covered_words(words, 5)
    assert [" ".join(t.split()) for i, t in got[:3]] == [" ".join(w) for w in left]
    assert got[2][1] == "old fish\n\nnew fish"
    assert got[3][1] == got[0][1]
    whole = "home about the whole team\n\ncontact us today or call\n\none fish two fish"
    assert got[4:] == [(11, whole), (12, whole), (13, ""), (13, "")]
    assert main_text.extract_text(table.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_pages_of_the_tables(spark, data_root, folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_root}/{folder}/pages.parquet").collect()}
    for row in main_text.page_texts(spark, f"{data_root}/{folder}").collect():
        inside = re.search("<article>(.*)</article>", pages[row.page_id] or "", re.S)
        parts = re.split("</?(?:p|h1)>", inside[1]) if inside else []
        blocks = [" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split()) for part in parts]
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)
