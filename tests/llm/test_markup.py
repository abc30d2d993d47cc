"""Wrappers of web pages, and the texts that they give."""

import random
from html.parser import HTMLParser

from eventloom.llm import markup


def wrapper(*pages):
    found = None
    for html in pages:
        page = markup.page_wrapper(markup.page_tree(html))
        found = page if found is None else markup.align(found, page)
    return found


def test_mismatches_become_optional_or_repeated():
    assert wrapper("<h1>a</h1><div>b</div>", "<h1>c</h1><h2>d</h2><div>e</div>") == [
        [0, 0, {"h1": [[0, 0, {"#": []}]]}], [1, 0, {"h2": [[0, 0, {"#": []}]]}], [0, 0, {"div": [[0, 0, {"#": []}]]}]]
    assert wrapper("<div>a</div>", "<div>b</div><div>c</div>") == [[0, 1, {"div": [[0, 0, {"#": []}]]}]]
    group, = wrapper("<h2>a</h2><p>b</p>", "<h2>a</h2><p>b</p><h2>c</h2><p>d</p>")
    assert group[:2] == [0, 1] and set(group[2]) == {"h2", "p"}


def test_a_wrapper_has_a_place_for_every_text_of_its_pages():
    rng = random.Random(5)

    def made_up(depth=0):
        return "".join(f"<{n}>{made_up(depth + 1) if depth < 3 and rng.random() < .5 else 'x'}</{n}>"
                       for n in rng.choices(["div", "section", "h2", "ul", "blockquote"], k=rng.randint(1, 5)))

    for _ in range(40):
        pages = [made_up() for _ in range(6)]
        places = markup.Places(wrapper(*pages))
        # A repeated page changes nothing.
        assert wrapper(*pages, pages[-1]) == wrapper(*pages)
        for html in pages:
            found = [place for place, _, _ in places.texts(markup.page_tree(html))]
            assert len(found) == html.count("x") and all(found)


def test_names_count_as_a_whole(spark):
    html = ('<article><p class="share-price">Shares rose</p><div class="ad-hoc-committee">They met</div>'
            '<div class="comment-list">Nice</div><div class="site-footer">Imprint</div><p class="ad">Buy</p></article>')
    got = markup.extract_pages(spark.createDataFrame([(1, None, html)], "page_id long, url string, html string")).first()
    assert got.text == "Shares rose\nThey met"


def test_articles_of_one_place_stay_together(spark):
    page = "<main><article>one {0}</article><article>two {0}</article></main><p>else</p>"
    rows = [(i, "http://h.example/", page.format(i)) for i in range(4)]
    got = markup.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {i: f"one {i}\ntwo {i}" for i in range(4)}


def test_very_long_and_broken_pages(spark):
    n = 100_000
    rows = [(1, "http://a.example/", "<div>" * n + "deep"), (2, "http://a.example/", "text" + "<a " * n + '"'),
            (3, "http://a.example/", "<p>word " * n), (4, "http://a.example/", "<p><div>" * n + "deep"), (4, None, None)]
    got = markup.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id, r.text) for r in got) == [
        (1, "deep"), (2, "text"), (3, "\n".join(["word"] * n)), (4, ""), (4, "deep")]


class Article(HTMLParser):
    """Plain reading of well-formed pages: the lines between the article's tags."""

    def __init__(self, html):
        super().__init__()
        self.inside, self.lines = False, [""]
        self.feed(html)

    def handle_starttag(self, tag, attrs):
        self.inside |= tag == "article"
        self.lines.append("")

    def handle_endtag(self, tag):
        self.inside &= tag != "article"
        self.lines.append("")

    def handle_data(self, data):
        self.lines[-1] += data if self.inside else ""


def test_extraction_equals_a_plain_reading(spark):
    rng = random.Random(7)
    rows = []
    for i in range(120):
        blocks = "".join(f"<{t}> {t} &amp; {rng.random()}\n x </{t}>" for t in rng.choices(["p", "h2", "div", "pre"], k=rng.randint(1, 9)))
        rows.append((i, f"http://h{i % 3}.example/{i}", f"<nav>Menu</nav><div>{i}</div><article>{blocks}</article><div>End</div>"))
    got = markup.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    plain = {i: "\n".join(" ".join(line.split()) for line in Article(html).lines if line.strip()) for i, _, html in rows}
    assert {r.page_id: r.text for r in got} == plain
