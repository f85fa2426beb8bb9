"""Main texts of made-up pages, and the line alignment against a plain table."""

import random

from fleetlake.llm.pages import main_texts, read_lines, shared_lines


def common(a, b):
    table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a):
        for j, y in enumerate(b):
            table[i + 1][j + 1] = table[i][j] + 1 if x == y else max(table[i][j + 1], table[i + 1][j])
    return table[-1][-1]


def test_alignment_is_longest():
    rng = random.Random(1)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        shared = [a[i] for i in sorted(shared_lines(a, b))]
        assert len(shared) == common(a, b) == common(shared, b)


def test_markup():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Menu</a></nav>
    <!-- <p>no</p> --><article class="post"><h1>A &amp; B</h1><div class="ad box">Buy</div><p><b>One&nbsp; two<br>three<p>Fo<i>ur</i>
    <script>var t="</p>";</script><ul><li>x<li>y</ul><aside>Side</aside><p class="notice">N<p>Last a > b</article>
    <section id="comments"><article>Me too</article></section><footer>End</footer>"""
    assert [t for t, _ in read_lines(page)] == ["A & B", "One two three", "Four", "x", "y", "Last a > b"]
    assert read_lines("<p a='unclosed>x") in ([], [("<p a='unclosed>x", False)])


def test_marks_of_the_page_and_its_article_leave_nothing_out():
    page = """<html class="js no-cookies"><body class="has-sidebar" id="menu" role="banner"><div class="sidebar">Side</div>
    <main id="related" class="with-footer"><article class="post no-comments"><p>Text</p><p class="ad">Buy</p>
    <article class="comment"><p>Me too</p></article></article><article hidden>Draft</article></main></body></html>"""
    assert read_lines(page) == [("Text", True)]


def test_shared_lines_of_the_nearest_page_go(spark):
    page = lambda text: f"<div>Our shop</div><div>Open daily</div><p>{text}</p><div>Call us</div>"
    rows = [(i, f"https://shop.example/{'abc'[i % 3]}/{i}", page(f"Item {i}")) for i in range(60)]
    rows += [(100, "http://b.example/x", "<article><p>Same</p></article>"), (101, "http://b.example/y", "<article><p>Same</p></article>"),
             (102, None, None), (103, "http://c.example", page("alone"))]
    got = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)).collect()}
    assert got == {i: f"Item {i}" for i in range(60)} | {100: "Same", 101: "Same", 102: "",
                                                         103: "Our shop\nOpen daily\nalone\nCall us"}
    assert main_texts(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
