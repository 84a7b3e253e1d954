import time

import pytest

from quillgrid.llm.html_text import Page, extract_texts


@pytest.mark.parametrize("source,text", [
    ("", ""),
    ("just &amp; text &lt;b&gt; a < b", "just & text <b> a < b"),
    ("<p>one<p>two<br>three", "one two three"),
    ("<article><h1>Ti<b>t</b>le</h1><p><b>a\n b<br><p>c</p>d</article><footer>no</footer>", "Title a b c d"),
    ('<body><nav><ul><li>menu</ul></nav><div class="ad">no</div><div class="text">yes</div>', "yes"),
    ('<script>var t="</p>";</script><style>p{}</style><!-- <p>no</p> --><p title="a>b">yes</p>', "yes"),
    ("<header>site</header><main><header><h1>Title</h1></header>text<aside>no</aside><form>no</form></main>after", "Title text"),
    ('<article>text<section id="comments"><article>first!</article></section></article>', "text"),
    ("<article>text <script>unclosed", "text"),
    ("<p>text <a href='x", "text"),
    ("<ul><li>a<ul><li>b</ul><li>c</ul><table><tr><td>d<td>e</table>", "a b c d e"),
    ("<p>ad</p><p class='headline'>caf&eacute;&nbsp;&#233;</p></div></p>", "ad café é"),
    ('<h2 id="related-work">Related work</h2><section id="search"><h3>Search</h3><p>We search.</p></section><p class="share-price">9</p>', "Related work Search We search. 9"),
    ('<div class="notice">no</div><div id="site-notice">no</div><div class="related-posts"><h3>no</h3><a>no</a> <a>no</a></div><p>yes', "yes"),
    ('<div class="menu"><article>no</article></div><div><p>yes</div><p class="ad">no</p><ul><li class="comment">no</ul>', "yes"),
    ("<div hidden>no</div><div aria-hidden='true'>no</div><div aria-hidden='false'>yes</div>", "yes"),
])
def test_one_page(source, text):
    assert Page(source).text(set()) == text


def test_parts_that_recur_on_a_host_are_deleted(spark):
    def page(i, box="<div class='c7'>Read <b>our</b> magazine</div>"):
        return f"<body>{box}<p>Text {i}.</p><p>Another {i}</p><div class='c9'>All our offices</div></body>"

    def article(i):
        return f"<article><div>Join our club</div><p>Same quote.</p><p>Text {i}.</p></article>"

    rows = [(i, f"http://A.example.com/{i}", page(i)) for i in range(30)]
    rows += [(100 + i, f"https://b.example.com?{i}", page(i)) for i in range(3)]
    rows += [(200 + i, f"http://c.example.com/{i}", article(i)) for i in range(20)]
    rows += [(300, None, page(0)), (301, "http://a.example.com/x", None), (0, "http://A.example.com/0", page(0))]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")
    found = {r.page_id: r.text for r in extract_texts(pages).collect()}
    assert extract_texts(pages).count() == len(rows)
    for i in range(30):
        assert found[i] == f"Text {i}. Another {i}"
    assert found[101] == "Read our magazine Text 1. Another 1 All our offices"
    assert found[205] == "Same quote. Text 5."
    assert found[300] == "Read our magazine Text 0. Another 0 All our offices"
    assert found[301] == ""
    assert extract_texts(pages.limit(0)).count() == 0


def test_copies_of_a_page_keep_their_article(spark):
    source = "<body><script>{}</script><div class='text'><p>Only article.</p></div></body>"
    rows = [(i, "http://a.example.com/1", source.format(i)) for i in range(12)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert [r.text for r in extract_texts(pages).collect()] == ["Only article."] * 12


def test_a_block_on_few_of_many_pages_is_deleted(spark):
    rows = [(i, f"http://a.example.com/{i}", f"<article>{'<div>Spring sale</div>' if i < 10 else ''}<p>Text {i}.</p></article>") for i in range(200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_texts(pages).collect()} == {i: f"Text {i}." for i in range(200)}


def test_texts_that_recur_inside_of_articles_stay(spark):
    plain = "<body><div><h2>Introduction</h2><p>Text {0}.</p><table><tr><td>5<td>{0}</table></div></body>"
    article = "<article><p>Text {0}.</p><section><h3>Result</h3><p>No change.</p></section><ul><li>yes</ul><ul><li><a>More</a></ul></article>"
    rows = [(1000 * k + i, f"http://{k}.example.com/{i}", source.format(i)) for k, source in enumerate((plain, article)) for i in range(40)]
    found = {r.page_id: r.text for r in extract_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Introduction Text {i}. 5 {i}" for i in range(40)} | {1000 + i: f"Text {i}. Result No change. yes" for i in range(40)}


def test_broken_pages_take_linear_time():
    def seconds(n):
        start = time.perf_counter()
        Page("<p>" + "<b>x" * n + "</i></span>" * n + "<div class='menu'>" * n + "y" + "</div>" * n).text(set())
        return time.perf_counter() - start

    seconds(100)
    assert seconds(16_000) < 10 * seconds(4_000)


def test_long_and_deep_pages():
    assert len(Page("<p>" + "word " * 200_000).text(set())) == 999_999
    assert Page("<div>" * 3000 + "deep").text(set()) == "deep"
    assert Page("<" * 20_000).text(set()) == "<" * 20_000
