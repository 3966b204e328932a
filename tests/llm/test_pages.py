"""Page text and WARC archives."""

import random
from html import unescape

import pytest

from threadpulse.llm import html_text, warc

PAGE = """<!doctype html><html><head><title>Title</title><script>var a = "</p><p>no";</script></head><body>
<header class="site">Site</header><div id="cookie-notice">We use cookies</div>
<main><article><header><h1>Big &amp; bold</h1></header><p>One <a href=x>link</a>  here.<p>Two<br>lines<aside>beside</aside>
<form><label>Name</label><input name=q></form><ul><li>first<li>second</ul><section id=comments><p>me too</p></section>
<p>&eacute;nd</p></article></main><footer>foot</footer></body></html>"""


def test_article_text():
    tree = html_text.train_tree()
    assert html_text.main_text(PAGE, tree) == "Big & bold\nOne link here.\nTwo lines\nfirst\nsecond\nénd"
    assert html_text.main_text("<article><p>cut off</p><p>here &am</artic", tree) == "cut off\nhere &am"
    words = "word " * 40
    page = f"<div class=menu><a>Home</a></div><h2>A heading of words</h2><p>{words}</p><p>Short.</p><p>{words}</p><div><a>x</a> <a>y</a></div>"
    assert html_text.main_text(page, tree).split("\n") == ["A heading of words", words.strip(), "Short.", words.strip()]


WORDS = ("word " * 40).strip()


@pytest.mark.parametrize("name", ["layout has-sidebar", "sidebar-left-layout"])
def test_article_inside_a_layout_wrapper(name):
    side = "<div class=sidebar><article><p>teaser</p></article></div><div class=share>share</div>"
    page = f"<body><div class='{name}'><article><h1>Title</h1><p>{WORDS}</p>{side}</article>{side}</div></body>"
    assert html_text.main_text(page, html_text.train_tree()) == f"Title\n{WORDS}"


@pytest.mark.parametrize("outer, own", [("comments", ""), ("related-stories", ""), ("sidebar", ""), ("thread", "comment"), ("thread", "comment odd")])
def test_page_whose_only_articles_are_beside_its_text(outer, own):
    beside = f"<article class='{own}'><p>{WORDS}</p></article>" * 3
    page = f"<div><p>{WORDS}</p><p>{WORDS}</p></div><div class={outer}>{beside}</div>"
    assert html_text.main_text(page, html_text.train_tree()) == f"{WORDS}\n{WORDS}"


def test_article_named_comment_that_is_the_page():
    page = f"<div>Paper</div><article class=comment><p>{WORDS}</p><div class=share>share</div></article>"
    assert html_text.main_text(page, html_text.train_tree()) == WORDS


def test_pages_with_very_many_open_elements():
    tree = html_text.train_tree()
    inline = html_text.main_text("<article><p>" + "<b>x " * 50_000, tree)
    assert inline.split() == ["x"] * 50_000 and "\n" not in inline
    assert html_text.main_text("<article>" + "<div>x " * 20_000 + "</article>", tree).count("x") == 20_000


def _build_page(rng: random.Random) -> tuple[str, str]:
    """A page made up at random, and its main text."""
    text = lambda n: " ".join(rng.choices("alpha beta gamma delta épsilon &amp;zeta eta theta".split(), k=n))
    link = lambda n: f"<a href=/x/>{text(n)}</a>"
    menu = "".join(f"<li>{link(rng.randint(1, 3))}</li>" for _ in range(rng.randint(3, 6)))
    article = rng.random() < 0.6
    main, wanted = [], []

    def say(markup: str, words: str):
        main.append(markup.format(words))
        wanted.append(unescape(words))

    say(rng.choice(["<h1>{}</h1>", "<div class=article-header><h1>{}</h1></div>", "<header><h1>{}</h1></header>" if article else "<h1>{}</h1>"]), text(6))
    for _ in range(rng.randint(2, 6)):
        say(rng.choice(["<p>{}</p>", "<p>{}", "<div>{}</div>"]), text(rng.randint(25, 90)))
        extra = rng.randrange(6)
        if extra == 0:
            say("<h2>{}</h2>", text(rng.randint(2, 5)))
            say("<p>{}</p>", text(40))
        elif extra == 1 and article:
            words = text(4)
            main.append(f"<p><a href=/y>{words}</a></p>")
            wanted.append(unescape(words))
            say("<p>{}</p>", text(30))
        elif extra == 2:
            main.append(f"<ul>{menu}</ul>")
            say("<p>{}</p>", text(30))
        elif extra == 3:
            main.append(rng.choice(["<div class='cookie-notice'>{}</div>", "<div class=share-buttons>{}</div>", "<aside>{}</aside>"]).format(text(8)))
    name = rng.choice(["", "post notice-board", "entry", "layout has-sidebar"])
    body = f"<article class='{name}'>{''.join(main)}</article>" if article else f"<div class='{name}'>{''.join(main)}</div>"
    body = rng.choice(["", "<div id=ad-slot>buy {0}</div>"]).format(text(12)) + body + f"<section class=comments><p>{text(20)}</p><p>{text(15)}</p></section>"
    body = f"<nav><ul>{menu}</ul></nav><script src=x.js/>var a = 'no';</script>{body}<footer><p>{text(9)}</p></footer>"
    if rng.random() < 0.4:
        body = f"<form action=/page.aspx><label>Search</label><input name=q>{body}</form>"
    return f"<html><head><title>{text(3)}</title></head><body>{body}</body></html>", "\n".join(wanted)


def test_pages_with_known_text():
    tree = html_text.train_tree()
    for seed in range(300):
        page, wanted = _build_page(random.Random(seed))
        assert html_text.main_text(page, tree) == wanted, (seed, page)


def test_links_count_by_what_surrounds_them():
    features = set()

    def walk(tree):
        if not isinstance(tree, bool):
            features.add(tree[0])
            walk(tree[2])
            walk(tree[3])

    walk(html_text.train_tree())
    assert {1, 2} <= features and features & {3, 5} and features & {4, 6}


def test_tree_fits_its_table():
    wrong = 0
    tree = html_text.train_tree()
    for page in html_text.LABELLED_PAGES.strip().splitlines():
        blocks = [b.split() for b in page.split(",")]
        rows = html_text._features([(p, int(w), int(d) / 100) for p, w, d, _ in blocks])
        wrong += sum(html_text._judge(tree, r) != (b[3] == "1") for r, b in zip(rows, blocks))
    assert wrong == 0


def test_pages_of_a_table(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, "")], "page_id bigint, html string")
    assert [len(r.t) for r in pages.select(html_text.extract_text(pages.html).alias("t")).collect()][1:] == [0, 0]


@pytest.fixture()
def pages(spark):
    long = "<p>" + "é€𝄞 WARC/1.1\r\n\r\n" * 9000
    rows = [(5, "http://a/ b\n", long), (3, None, long), (4, "http://c", ""), (6, "u", None), (7, "u", "x\r\n\r\n0\r\n\r\n"), (None, "n", "null id")]
    return spark.createDataFrame(rows, "page_id bigint, url string, html string").repartition(2)


def test_archives_round_trip(spark, pages, scratch):
    warc.write_archives(pages, f"{scratch}/all")
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch}/all").collect()}
    html = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        3: ("response", None), 5: ("revisit", 3), 4: ("response", None), 6: ("revisit", 4), 7: ("response", None), None: ("response", None)}
    for key, r in found.items():
        assert r.payload_bytes == len(html[key]) and r.payload_digest == warc.digest_of(html[key])
        assert r.payload is None if r.record_type == "revisit" else bytes(r.payload) == html[key]


def test_small_payloads_and_no_pages(spark, pages, scratch):
    warc.write_archives(pages, f"{scratch}/small", least_bytes=1)
    kinds = {r.page_id: r.record_type for r in warc.read_archives(spark, f"{scratch}/small").collect()}
    assert kinds[4] == kinds[6] == "response" and kinds[5] == "revisit"
    warc.write_archives(pages.where("false"), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_missing_segment_is_an_error(spark, scratch):
    segments = list(warc.records_of(1, 1, "u", b"x" * 100_000, None))
    with open(f"{scratch}/part.warc", "wb") as file:
        file.write(b"\r\n\r\n".join(segments[:1] + segments[2:]) + b"\r\n\r\n")
    with pytest.raises(Exception, match="segments are missing"):
        warc.read_archives(spark, scratch).collect()
