"""Main text of web pages made up for the test, and of the given pages against the article element."""

import html
import re

from pedalcast.llm import html_blocks, queries

TEXT = "This is the first part of the story, and it has all that a reader would want to know about the matter."
MORE = "There was more to it than they had thought, so we went on with the work for the rest of the day."


def test_surroundings_go_and_short_blocks_follow_neighbours():
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style></head><body class="page">
    <header><a href=/>Home</a></header><nav><ul><li><a href=/a>One</a><li><a href=/b>Two</a></ul></nav>
    <div class="cookie-notice">We use cookies, and you are to agree with this if you want to go on with it all now.</div>
    <article><header><h1>A &amp; B</h1></header><p>{TEXT}<p>Short&nbsp;one.</p><script>var a = "<p>{TEXT}</p>";</script>
    <aside>{MORE}</aside><!-- <p>{MORE}</p> --><p>{MORE}</p></article>
    <form><label>Name</label><textarea>{TEXT}</textarea></form><section id="comments"><p>{TEXT}</p></section>
    <footer>&copy; {MORE}</footer></body></html>"""
    assert html_blocks.main_text(page) == f"A & B\n{TEXT}\nShort one.\n{MORE}"


def test_pages_without_article_element():
    page = f"<div>Menu</div><div><a href=x>{TEXT}</a></div><p>{TEXT}</p><p>Yes.</p><p>{MORE}</p><div>End</div><div><a href=y>Imprint</a></div>"
    assert html_blocks.main_text(page) == f"{TEXT}\nYes.\n{MORE}"


def test_wrappers_named_like_surroundings():
    story, comments = f"<p>{TEXT}</p><p>{MORE}</p>", f'<section id="comments"><article class="comment"><p>{MORE * 5}</p></article></section>'
    side = f'<div class="sidebar"><p>{TEXT}</p></div>'
    for page in (f'<div class="content-sidebar-wrap"><main>{story}{comments}</main>{side}</div>',
                 f'<div class="has-sidebar"><article>{story}</article>{side}{comments}</div>',
                 f'<div class="has-sidebar"><div>{story}</div>{side}</div>',
                 f'<div class="cookie-bar-open"><main>{story}</main></div><p>Imprint</p>',
                 f'<div class="widget"><p>{TEXT}</p></div><div class="widget"><p>{MORE}</p></div>',
                 f"<div>{story}</div>{comments}"):
        assert html_blocks.main_text(page) == f"{TEXT}\n{MORE}", page


def test_other_languages_and_short_pages():
    russian = "Это первая часть рассказа, и в ней есть всё, что читатель хотел бы знать об этом деле и о людях."
    polish = "Dawno temu w małym miasteczku mieszkał stary zegarmistrz, którego wszyscy sąsiedzi bardzo lubili."
    chinese = "这是故事的第一部分，里面有读者想知道的一切。"
    menu = "<nav>Menu</nav><div><a href=x>Home</a></div>"
    for text in (russian, polish, chinese, "One short line."):
        assert html_blocks.main_text(f"{menu}<p>{text}</p><p>{text}</p><div><a href=y>Next</a></div>") == f"{text}\n{text}"
    assert html_blocks.main_text(f"{menu}<p>{russian}</p><p>{russian}</p><p>{TEXT}</p>{menu}") == f"{russian}\n{russian}\n{TEXT}"


def test_odd_pages():
    assert [html_blocks.main_text(p) for p in (None, "", "   ", "<", "<p", "<!-- open", "<script>x")] == [""] * 7
    assert html_blocks.main_text("<article>Hm.</article>") == "Hm."
    assert html_blocks.main_text("<div>Menu</div><article>Hm.<div><a href=x>Next</a></div></article>") == "Hm."
    assert html_blocks.main_text("<article>" + f"<p>{TEXT}</p>" * 3000) == "\n".join([TEXT] * 3000)


def test_rows(spark):
    df = spark.createDataFrame([(1, None, "old"), (1, None, "old"), (None, "<article>a</article>", None)], "id long, html string, text string")
    assert sorted(r.text for r in html_blocks.extract(df).collect()) == ["", "", "a"]
    assert html_blocks.extract(df.limit(0)).count() == 0


def test_given_pages(spark, sf0001):
    pages = {p.page_id: p.html for p in spark.read.parquet(f"{sf0001}/pages.parquet").collect()}
    got = queries.page_texts(spark, sf0001).collect()
    assert len(got) == len(pages)
    for r in got:
        article = re.search(r"<article>(.*)</article>", pages[r.page_id], re.S)[1]
        blocks = (" ".join(html.unescape(re.sub(r"<[^>]+>", "", b)).split()) for b in re.split(r"</?(?:p|h1)>", article))
        assert r.text == "\n".join(b for b in blocks if b)
        assert r.n_chars == len(r.text)


def test_links_that_belong_to_an_article():
    """Pages made up for the test: a linked author, linked sources and a part named after its subject stay; a pager goes."""
    page = f"""<div><a href=/>Home</a></div><article><h1>A day</h1><div>By <a href=/j>Jane Doe</a></div><p>{TEXT}</p>
    <div class="search-results-summary"><p>{MORE}</p></div><h2>Sources</h2><ul><li><a href=x>Report of the council</a><li><a href=y>The Herald</a></ul>
    <div><a href=/2>Next page</a></div><nav><a href=z>Sport</a></nav></article><div><a href=q>Imprint</a></div>"""
    assert html_blocks.main_text(page) == f"A day\nBy Jane Doe\n{TEXT}\n{MORE}\nSources\nReport of the council\nThe Herald"


def test_large_malformed_pages_take_little_time():
    """Pages of a megabyte made up for the test: open tags, quotes, comments and elements without an end."""
    import time

    begun = time.time()
    for piece in ("a <b c ", "<a \">\" ", "<! x", "<div>x", "<b>x", "<b>x<div>y</div>", '<div class="ad">x', "<p>x<i>", "</x>a", "<a '\">", "<", "<!-- ", "<script>"):
        for end in ("", ">", "'>", '">'):
            html_blocks.main_text(piece * (1_000_000 // len(piece) // 4) + end)
    assert time.time() - begun < 120
