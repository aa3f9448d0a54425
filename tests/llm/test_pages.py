"""Main text of made-up web pages."""

from __future__ import annotations

from pitwall.llm.html_extraction import align, extract, extract_pages, parse, wrapper

PAGE = """<html><head><title>T</title><style>p{{}}</style></head><body class="single"><nav><ul><li><a href=/>Home</a></ul></nav>
<div class="cookie-notice">We use cookies</div><div><p>Our motto</p><h1>Title {0}</h1><p>First&nbsp;&amp; <b>bo</b>ld
text {0}<br>next<p>Second {0}</div><div class=sidebar>More</div><form>Name <input></form>
<div id="comments"><p>Nice!</p></div><script>var t="</p>";</script><footer>&copy; {0}</footer></body></html>"""


def test_template_text_is_learned_and_left_out():
    template = wrapper([PAGE.format(i) for i in range(4)])
    assert extract(PAGE.format(9), set(template)) == "Title 9 First & bold text 9 next Second 9"
    assert extract(PAGE.format(9)) == "Our motto Title 9 First & bold text 9 next Second 9"
    assert wrapper([PAGE.format(1)]) == []


def test_tree_matching_keeps_order():
    size, pairs = align(parse("<ul><li>a<li>b<p>c</p></ul>"), parse("<ul><li>x</ul>"))
    assert size == 3 and [a.tag for a, _ in pairs] == ["#page", "ul", "li"]


def test_articles_are_preferred_and_broken_pages_are_read():
    assert extract("<body><nav><ul><li>menu<article><h1>A</h1><p>b<p>c</article><p>outside</body>") == "A b c"
    assert extract("plain &lt;text&gt;") == "plain <text>" and extract("") == "" and extract("<<<>><p") is not None
    assert extract("<div>" * 3000 + "deep") == "deep"


def test_every_row_gets_a_text(spark):
    rows = [(i, f"http://h.example/{i}", PAGE.format(i), "x") for i in range(6)]
    rows += [(6, None, PAGE.format(6), "x"), (7, "http://h.example/7", None, "x"), (8, "not an address", "", None), rows[0], (None, "http://h.example", PAGE.format(1), "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_pages(pages).collect()
    assert len(found) == len(rows) and all(r.n_chars == len(r.text) for r in found)
    texts = {r.page_id: r.text for r in found}
    assert texts[0].startswith("Title 0") and texts[6].startswith("Our motto") and texts[7] == texts[8] == ""
    assert extract_pages(pages.limit(0)).count() == 0


def test_layout_words_dont_hide_the_article():
    for opening in ('<div class="no-sidebar">', '<div class="has-header layout">', '<div class="page without-menu">', '<div class="widget"><main>'):
        assert extract(f'<body><div class="sidebar">menu</div>{opening}<header class="entry-header"><h1>Title</h1></header><p>words</body>') == "Title words"
    assert extract('<body><div class="no-sidebar"><div class="sidebar left">menu</div><p>words</div></body>') == "words"


def test_deep_and_long_pages_are_aligned():
    deep = ["<body><nav>menu</nav>" + "<div>" * 3000 + f"text {i}" + "<p>x" * i for i in range(3)]
    long = [f"<body><h1>site</h1><table>{'<tr><td>a<td>b' * (10_000 + i)}</table><p>text {i}" for i in range(3)]
    for pages in (deep, long):
        assert "text 1" in extract(pages[1], set(wrapper(pages)))


def test_headings_that_every_article_has_stay():
    page = "<body><div><p>Our motto<h1>Title {0}</h1><h2>Summary</h2><p>short {0}<h2>Details</h2><p>long {0}<p>Made with care</div><div><p>All rights</div>"
    template = set(wrapper([page.format(i) for i in range(4)]))
    assert extract(page.format(9), template) == "Title 9 Summary short 9 Details long 9"


def test_versions_of_one_article_are_no_template(spark):
    article = "<h1>One title</h1><p>The only article of this host, in every version of its page.</p>"
    rows = [(i, f"http://one.example/{i}", f"<title>One</title><body><div>{article}</div><p>offer {i}") for i in range(6)]
    # Another host has as many versions of one article, and two more articles.
    rows += [(10 + i, f"http://three.example/{i}", f"<body><p>site name<div>{article}</div><p>offer {i}") for i in range(6)]
    rows += [(20 + i, f"http://three.example/{i}", f"<body><p>site name<div><h1>Title {i}</h1><p>Words {i}</div><p>offer {i}") for i in range(2)]
    found = {r.page_id: r.text for r in extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    text = "One title The only article of this host, in every version of its page."
    assert all(found[i] == f"{text} offer {i}" and found[10 + i] == f"{text} offer {i}" for i in range(6))
    assert found[21] == "Title 1 Words 1 offer 1"
