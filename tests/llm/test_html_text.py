"""Main texts of made-up pages, with a template that only its recurrence gives away."""

import time

from civicmatch.llm import html_text

SIDE = "<div><ul><li>Home<li>About us</ul></div>"


def test_article_without_side_matter():
    html = ("<html><head><title>no</title><script>var t='</p>';</script></head><body><nav><ul><li>menu</ul></nav><!-- <p>no --><div class='ad'>buy</div>"
            "<article><h1>Head&amp;line</h1><p><b>Bo</b>ld<br>text\n  here &eacute;<div class='share-links'>tweet</div><p>More<table><tr><td>a<td>b</table>"
            "<section id=comments><p>reader</section></article><footer>foot</footer></body>")
    assert html_text.Page(html).text(set()) == "Head&line Bold text here é More a b"
    assert html_text.Page("plain <b>te</b>xt &lt; <form>x</form>").text(set()) == "plain text <"
    assert html_text.Page("").text(set()) == html_text.Page("<nav>a").text(set()) == ""


def test_recurring_subtrees_go_but_copied_articles_stay(spark):
    rows = [(i, f"http://A.example/{i}", f"{SIDE}<div><p>text {i}</div>") for i in range(30)]
    rows += [(100 + i, "http://b.example/", "<article><div>copied</div></article>") for i in range(30)]
    rows += [(200, "http://c.example/", SIDE), (201, None, None), (None, "http://a.example/x", SIDE), (201, None, None)]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = html_text.main_texts(pages).collect()
    texts = {r.page_id: r.text for r in got}
    assert len(got) == len(rows) and all(r.n_chars == len(r.text) for r in got)
    assert all(texts[i] == f"text {i}" and texts[100 + i] == "copied" for i in range(30))
    assert texts[200] == texts[None] == "Home About us" and texts[201] == ""
    assert html_text.main_texts(pages.limit(0)).count() == 0


def test_template_goes_by_its_share_of_the_different_pages_of_a_host(spark):
    box = "<div class='x1'>Read this too</div>"
    rows = [(i, f"http://a.example/{i}", f"<article><div>story {i}</div>{box}</article>") for i in range(5)]
    rows += [(100 + i, f"http://b.example/{i}", f"<div>page {i if i > 25 else 0}</div>") for i in range(100)]
    rows += [(300 + i, f"http://c.example/{i}", f"<div><article>Top story</article></div><article>long enough story {i}</article>") for i in range(4)]
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = {r.page_id: r.text for r in got}
    assert all(texts[i] == f"story {i}" for i in range(5))
    assert all(texts[100 + i] == f"page {i if i > 25 else 0}" for i in range(100))
    assert all(texts[300 + i] == f"long enough story {i}" for i in range(4))


def test_boxes_round_the_article_or_most_of_the_text_are_no_side_matter():
    read = lambda html: html_text.Page(html).text(set())
    side = "<div class='sidebar'>aside</div>"
    assert read(f"<div class='page has-sidebar'><article>the story</article>{side}</div>") == "the story"
    assert read(f"<form><nav>{'link ' * 50}</nav><main>the story</main></form>") == "the story"
    assert read(f"<form id='menu'><div>the story</div>{side}</form>") == "the story"
    assert read("<aside><article>teaser</article></aside><div>a longer story</div>") == "a longer story"
    assert read("<article>the story</article><aside><article>teaser</article></aside>") == "the story"


def test_side_matter_goes_however_long_it_is():
    read = lambda html: html_text.Page(html).text(set())
    remarks = "".join(f"<li><article class='comment'><p>reader {i} says a lot more than the story</article>" for i in range(30))
    assert read(f"<article><h1>Title</h1><p>story<section class='comments'><ul>{remarks}</ul></section></article>") == "Title story"
    assert read(f"<article>story{remarks}</article>") == "story"
    assert read(f"<div><h1>Title</h1>story</div><div id='comments'><ul>{remarks}</ul></div>") == "Title story"
    assert read("<article>one<p class='advert'>buy<p>two <span class=ad>buy <span>now</span> or never</span>three</article>") == "one two three"
    assert read("<article><ul><li class='sponsored'>buy<li>item</ul><p class=ad>buy</article>") == "item"


def test_page_without_an_article():
    read = lambda html: html_text.Page(html).text(set())
    assert read("<header><h1>Site</h1>slogan</header><div><p>the story</div><footer>foot</footer>") == "the story"
    assert read("<a>Skip</a><div class='menu'><header>Site</header><h1>Title</h1><p>the story<div class='ads'>buy</div></div>") == "Title the story"
    assert read("<div class='no-sidebar'>the story</div>and more") == "the story and more"


def test_broken_and_deeply_nested_markup_takes_linear_time():
    start = time.process_time()
    assert len(html_text.Page("<a " * 350_000).text(set())) == 350_000 * 3 - 1
    assert html_text.Page("<a =\"<a\" " * 100_000 + "<p>x").text(set()) == "x"
    assert html_text.Page("<script>" + "</script " * 100_000).text(set()) == ""
    deep = html_text.Page("<div>" * 50_000 + "x" * 500_000)
    assert len(deep.subtrees()) == 50_000 and len(deep.text({1})) == 500_000
    assert time.process_time() - start < 10
