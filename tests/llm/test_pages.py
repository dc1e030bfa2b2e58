from functools import reduce

from cohortlake.llm.page_wrappers import Part, aligned, article_path, infer_wrappers, main_text, main_texts, parse, wrapper_of
from cohortlake.llm.url_model import Rule, judged_urls

PAGE = (
    "<html><head><title>T</title><script>if (a<b) x='</p>';</script></head><body><header>Site</header>"
    "<nav><ul><li><a href=x>Home</a></ul></nav><article><h1>Title {0}</h1><p class=lead>First &amp; <b>bold</b>\n text {0}"
    "<p>Second<br>line {0}<div class='comments'><p>Reader</p></div><form>Mail<input></form><p>Share this page</p></article>"
    "<div class=\"ad\">Buy &gt; now</div><footer>&copy; us"
)


def test_the_article_comes_out_in_blocks():
    assert main_text(PAGE.format(1), None) == "Title 1\n\nFirst & bold text 1\n\nSecond line 1\n\nShare this page"
    assert main_text(None, None) == main_text("", None) == main_text("<p", None) == ""


def test_wrappers_fold_repeats_and_mark_what_is_optional():
    one = wrapper_of(parse("<main><h2>a</h2><p>b</p><p>c</p></main>"))
    both = aligned(one, wrapper_of(parse("<main><h2>a</h2><table><tr><td>1</table><p>d</p></main>")))
    heading, *others = both.parts[0].parts
    assert heading.same and heading.n == both.n == 2
    table, block = sorted(others, key=lambda part: part.kind, reverse=True)
    assert table.n == 1 and block.repeated and block.n == 2 and not block.same
    assert [part.kind for part in article_path(both)[0]] == ["", "main"]


def test_pages_of_a_host_share_a_wrapper(spark):
    html = "<body><div class=top>Daily news</div><section><h2>{0}</h2><div class=body>Story number {0} is long enough. {1}</div></section></body>"
    pages = [(i, f"http://A.example/{i}?x", html.format(i, "More. " * i)) for i in range(12)]
    pages += [(20, None, PAGE.format(2)), (21, "http://b.example", None), (22, "http://a.example/odd", PAGE.format(3)), (0, "http://c.example", "")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    # In more partitions than rows, some partitions are empty.
    for dealt, limit in ((rows, 16_000_000), (rows, 0), (rows.repartition(2 * len(pages)), 0)):
        found = [(r["page_id"], r["text"]) for r in main_texts(dealt, limit).collect()]
        assert len(found) == len(pages)
        assert all("Story number 5" in t and "Daily news" not in t for i, t in found if i == 5)
        assert dict(found)[20].startswith("Title 2") and dict(found)[22].startswith("Title 3") and dict(found)[21] == ""
    assert main_texts(rows.limit(0)).count() == 0


def test_wrappers_are_plain_json():
    own = wrapper_of(parse(PAGE.format(1)))
    assert Part.from_json(own.to_json()).to_json() == own.to_json()


def _host_wrapper(pages):
    return reduce(aligned, (wrapper_of(parse(p)) for p in pages))


def test_text_of_an_article_stays_however_many_pages_have_it():
    html = "<body><div>Daily news</div><article><h2>Summary</h2><p>Story {0}</p><blockquote>Said once</blockquote></article>"
    for copies in (1, 7, 8, 40):
        pages = [html.format(1)] * copies + [html.format(2).replace("<blockquote>Said once</blockquote>", "")]
        wrapper = _host_wrapper(pages)
        assert main_text(pages[0], wrapper) == "Summary\n\nStory 1\n\nSaid once"
        assert main_text(pages[-1], wrapper) == "Summary\n\nStory 2"


def test_long_text_that_all_pages_have_does_not_hide_the_article():
    html = "<body><div><p>{0}</p></div><section><p>Story {1} {2}</p></section>"
    pages = [html.format("All rights reserved. " * 20, i, "and more " * 20) for i in range(9)]
    assert main_text(pages[3], _host_wrapper(pages)).startswith("Story 3")


def test_an_article_is_found_inside_what_is_named_like_an_aside():
    article = "<h1>Title</h1><p>Long text of the article</p>"
    for around in (
        "<body class='no-sidebar'><article>{}</article>",
        "<body class='sidebar'><main id=share>{}</main>",
        "<body><div class='content has-sidebar'>{}</div>",
        "<body><form id=page><div class=widget><article>{}</article></div></form><p>Note</p>",
        "<body><div class=widget>{}</div><footer>Us</footer>",
    ):
        assert main_text(around.format(article), None) == "Title\n\nLong text of the article"
    # Neither a menu nor readers' comments take the article's place.
    assert main_text("<body><ul class=menu><li>Home</ul>", None) == ""
    assert main_text("<body><p>Text</p><div class=comments><article>A long reply to it</article></div>", None) == "Text"


def test_a_page_that_no_wrapper_fits_gives_its_own_text():
    wrapper = _host_wrapper([PAGE.format(i) for i in range(3)])
    assert main_text("Hello <b>world</b>", wrapper) == main_text("Hello <b>world</b>", None) == "Hello world"
    assert main_text("<article></article><div>Elsewhere</div>", wrapper) == "Elsewhere"


def test_a_wrapper_does_not_grow_with_the_number_of_pages():
    html = "<body class='page-{0}'><div id='box-{0}' class='c{0} box'><article id='post-{0}' class='post-{0} post'>{1}</article></div>"
    kinds = ("<p>Text {0}</p>", "<h2>Part {0}</h2>", "<ul><li>Item {0}</ul>", "<blockquote>Quote {0}</blockquote>")
    pages = [html.format(i, "".join(kinds[(i * k * k + k) % 4].format(i) for k in range(i % 13 + 4))) for i in range(300)]
    few, many = (len(_host_wrapper(pages[:n]).to_json()) for n in (30, 300))
    assert many < 1.2 * few
    assert "Text 7" in main_text(pages[7], _host_wrapper(pages))


def test_wrappers_of_many_parts_become_one_for_each_host(spark):
    pages = spark.range(200).selectExpr("concat('h', id % 2) AS host", "concat('<article><p>Text ', id, '</p></article>') AS html")
    found = infer_wrappers(pages.repartition(70)).collect()
    assert sorted((r["host"], Part.from_json(r["wrapper"]).n) for r in found) == [("h0", 100), ("h1", 100)]


def test_the_article_of_plain_blocks_is_what_differs_between_pages(spark):
    html = "<body>{1}<div>Home News Contact</div><div><h1>Story {0}</h1><p>Text {0}</p></div>{2}<div>Copyright by us</div></body>"
    more = {3: ("<div>We use cookies</div>", ""), 4: ("", "<div>More of story 4</div>")}
    pages = [html.format(i, *more.get(i, ("", ""))) for i in range(20)]
    assert main_text(pages[1], None) != "Story 1\n\nText 1"  # one page alone doesn't tell
    rows = spark.createDataFrame([(i, "http://a.example/", page) for i, page in enumerate(pages)], "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in main_texts(rows.repartition(4)).collect()}
    assert all(found[i] == f"Story {i}\n\nText {i}" for i in range(20) if i != 4)
    assert found[4] == "Story 4\n\nText 4\n\nMore of story 4"


def test_pages_nested_to_any_depth_give_their_text():
    deep = "<div>" * 100_000 + "<p>Deep text</p>"
    wrapper = _host_wrapper([deep, deep.replace("Deep", "Other"), "<div><p>Short</p></div>"])
    assert main_text(deep, None) == main_text(deep, Part.from_json(wrapper.to_json())) == "Deep text"
    assert main_text("<article>" + deep + "</section>" * 100_000 + "</article>", None) == "Deep text"


RULES = [Rule("block", "net", "/"), Rule("allow", "good.net", "/en/"), Rule("allow", "org", "/")]


def test_the_longest_rule_wins_and_other_urls_go_by_spelling(spark):
    urls = [f"http://calm-{i}.org/reading/{i}" for i in range(60)] + [f"http://spam-{i}.net/win/{i}" for i in range(60)]
    urls += ["https://WWW.Good.NET/en/x?q", "http://good.net/de", "x://notnet/", None, "no scheme", "http://net", "", "http://spam-7.com/win/3", "http://calm-7.com/reading/9"]
    rows = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    found = {r["page_id"]: r for r in judged_urls(rows, RULES).collect()}
    assert len(found) == len(urls)
    assert [(found[i]["host"], found[i]["path"], found[i]["rule"], found[i]["verdict"]) for i in (120, 121)] == [
        ("www.good.net", "/en/x", "good.net/en/", "allow"), ("good.net", "/de", "net/", "block"),
    ]
    assert [found[i]["rule"] for i in range(122, 127)] == [None] * 5
    assert (found[123]["host"], found[123]["verdict"]) == ("", "allow")
    assert (found[127]["verdict"], found[128]["verdict"]) == ("block", "allow")
    assert judged_urls(rows.limit(0), RULES).count() == 0
