import time

from skyledger.llm.html_text import extract_text, main_text
from skyledger.llm.url_filter import filter_urls

LONG = "The council said that the bridge will be open to the public on Monday, and that it is safe for all of them."


def test_article_without_its_surroundings():
    page = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header><h1>Site</h1></header>
    <nav><ul><li><a href="/a">A</a></ul></nav><div class="cookie-notice"><p>{LONG}</p></div>
    <article><header><h1>Open &amp; safe</h1></header><p>{LONG}<p>Short.<br>More</p><script>var a = "<p>x</p>"</script>
    <form><p>{LONG}</p></form><div class="comments"><p>{LONG}</p></div></article><aside>{LONG}</aside><footer>f</footer>"""
    assert main_text(page) == f"Open & safe\n{LONG}\nShort. More"


def test_open_blocks_follow_their_neighbours():
    links = "<p>" + " ".join(f'<a href="/{k}">of the day and more of it</a>' for k in range(9)) + "</p>"
    page = f"<div>Title</div><div>{LONG}</div>{links}<div>Imprint</div>{links}"
    assert main_text(page) == f"Title\n{LONG}"


def test_pages_in_other_languages_and_without_sentences():
    menu = "<ul>" + "".join(f'<li><a href="/{k}">Menu {k}</a>' for k in range(9)) + "</ul>"
    russian = "Городской совет сообщил, что новый мост через реку откроют для пешеходов и машин в понедельник утром."
    polish = "Rada miasta ogłosiła, że nowy most nad rzeką zostanie otwarty dla pieszych oraz samochodów w poniedziałek."
    chinese = "市议会宣布，新建的跨河大桥将于星期一上午向行人和车辆开放。"
    names = "Anna Smith, Ben Jones, Carla Brown, David Miller, Emma Wilson, Frank Moore, Grace Taylor, Henry Clark"
    for text in (russian, polish, chinese, names):
        assert main_text(f"{menu}<h1>1234</h1><p>{text}</p><p>5678</p><p>{text}</p>{menu}") == f"1234\n{text}\n5678\n{text}"
    assert main_text(f"{menu}<p>{LONG}</p><pre>{names}</pre><p>5678</p>{menu}") == f"{LONG}\n{names}\n5678"


def test_linked_text_of_an_article_stays():
    menu = "".join(f'<li><a href="/{k}">Menu {k}</a>' for k in range(5))
    page = f"""<main><ul class="menu">{menu}</ul><h1><a href="/1">Open on Monday</a></h1><p>{LONG}</p><p>See <a href="/2">the plan of
    the bridge</a>.</p><ul><li><a href="/3">Anna Smith</a><li><a href="/4">Ben Jones</a> (chair)</ul></main>"""
    assert main_text(page) == f"Open on Monday\n{LONG}\nSee the plan of the bridge.\nAnna Smith\nBen Jones (chair)"
    assert main_text(f"<main><ul>{menu}</ul></main>") == "\n".join(f"Menu {k}" for k in range(5))


def test_only_whole_names_reject():
    for names in ("no-sidebar", "layout-with-sidebar", "content has-banner", "comments-open", "main-content"):
        assert main_text(f'<div class="{names}"><article><p>{LONG}</p></article></div>') == LONG
        assert main_text(f'<div id="{names}"><p>{LONG}</p></div>') == LONG
    for names in ("site-footer", "cookie-banner", "post-comments", "share-buttons", "x sidebar", "ad", "advertisement"):
        assert main_text(f'<article>{LONG}</article><div class="{names}"><p>Away {LONG}</p></div>') == LONG
        assert main_text(f'<p>{LONG}</p><div class="{names}"><p>Away {LONG}</p></div>') == LONG
        assert main_text(f'<article><p>{LONG}</p><div class="{names}"><p>Away {LONG}</p></div></article>') == LONG
    assert main_text(f'<article><p class="social science">Of the hidden</p><p title="is hidden here">{LONG}</p></article>'
                     ) == f"Of the hidden\n{LONG}"


def test_article_in_a_named_container():
    assert main_text(f'<div class="widget"><main><p>{LONG}</p></main></div>') == LONG
    assert main_text(f'<article>{LONG}</article><div class="related"><article>Other {LONG}</article></div>') == LONG


def test_articles_that_are_comments_go():
    for names in ("comment", "comment reply-2", "related", "teaser"):
        assert main_text(f'<article><h1>One</h1>{LONG}</article><article class="{names}"><p>{LONG}</p></article>') == f"One\n{LONG}"
    assert main_text(f'<main><p>{LONG}</p><section id="comments"><article><p>{LONG}</p></article></section></main>') == LONG


def test_linked_authors_at_the_start_stay():
    names = ["Anna Smith", "Ben Jones", "Carla Brown", "David Miller", "Emma Wilson"]
    authors = "".join(f'<li><a href="/{n}">{n}</a></li>' for n in names)
    assert main_text(f"<article><ul>{authors}</ul><h1>Title</h1><p>{LONG}</p></article>") == "\n".join([*names, "Title", LONG])


def test_broken_markup_takes_linear_time():
    """A megabyte each of unclosed tags, open quotes, nested elements and comments."""
    for piece in ('<a href="x', "<a '", '<p "\'', "<div>", "<div><b>", "<", "<!", "<!--", "</p", "<p a=", "<td class=ad "):
        start = time.perf_counter()
        main_text(piece * (1_000_000 // len(piece)))
        assert time.perf_counter() - start < 3, piece


def test_odd_pages(spark):
    pages = spark.createDataFrame([(1, None, 0), (2, "", 0), (3, "<p><b>" + "of the " * 60_000, 0), (4, "<<>&#0;<a <p", 0)],
                                  "page_id long, html string, text int")
    rows = extract_text(pages).collect()
    assert [r.text for r in rows[:2]] == ["", ""] and len(rows[2].text) == 7 * 60_000 - 1
    assert extract_text(pages.where("false")).collect() == []


def test_longest_rule_then_links_decide(spark):
    bad = '<a href="http://x.bad.com/de/9">'
    pages = spark.createDataFrame([
        (1, "http://Example.ORG/es/1?x", ""), (2, "http://a.example.org/en/12", ""), (3, "http://b.org/es/", ""),
        (4, "http://x.bad.com/de/1", ""), (5, "http://x.bad.com/de/2", ""), (6, "http://friend.net/1", bad),
        (7, "http://other.net/", ""), (8, None, None), (9, "no host", None), (10, "http://example.org#/es/", None)],
        "page_id long, url string, html string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages).collect()}
    assert got == {
        1: ("example.org", "/es/1", "example.org/es/", "block"), 2: ("a.example.org", "/en/12", "example.org/en/1", "block"),
        3: ("b.org", "/es/", "org/", "allow"), 4: ("x.bad.com", "/de/1", "com/de/", "block"),
        5: ("x.bad.com", "/de/2", "com/de/", "block"), 6: ("friend.net", "/1", None, "block"),
        7: ("other.net", "/", None, "allow"), 8: ("", "", None, "allow"), 9: ("", "", None, "allow"),
        10: ("example.org", "", None, "block")}
    assert filter_urls(pages.where("false")).collect() == []


def test_distrust_reaches_far_hosts_over_many_links(spark):
    """Twelve links from the blocked page, each to a host that ten others link to."""
    rows = [("http://bad.com/de/1", "")] + [
        (f"http://h{k}-{j}.net/", f'<a href="//{f"h{k - 1}-0.net" if k else "BAD.com"}/x">') for k in range(12) for j in range(10)]
    pages = spark.createDataFrame([(i, *row) for i, row in enumerate([*rows, ("http://other.net/", "")])],
                                  "page_id long, url string, html string")
    got = {r.page_id: r.verdict for r in filter_urls(pages).collect()}
    assert got == {i: "block" for i in range(121)} | {121: "allow"}
