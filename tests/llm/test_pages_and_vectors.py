"""Addresses, page texts and vectors on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from typewise.llm import neighbours
from typewise.llm.host_reputation import judged_addresses
from typewise.llm.neighbours import nearest_vectors
from typewise.llm.page_text import aligned, content_slots, folded, main_text, page_slots, with_main_text

RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}


def test_rules_and_reputation(spark, stage):
    urls = [
        "http://WWW.Example.com/en/1?q=/es/",
        "https://m.example.com/en/2",
        "https://m.example.com/EN/2",
        "http://notexample.com/en/",
        "ftp://a.net/es/x#y",
        "http://com",
        "no address",
        None,
        *(f"http://{name}.org/{k}" for name in ("good", "bad") for k in range(40)),
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([(k, int(k < 48)) for k in range(8, 88)] + [(3, None), (9, 1)], "id long, good int")
    found = {x.page_id: x for x in judged_addresses(pages, outcomes, RULES, stage).collect()}
    assert [found[k].rule for k in range(8)] == ["www.example.com/en/", "example.com/en/", "com/", "com/", "net/es/", None, None, None]
    assert (found[0].host, found[0].path, found[7].host, found[7].path) == ("www.example.com", "/en/1", "", "")
    assert {found[k].verdict for k in range(8, 48)} == {"allow"} and {found[k].verdict for k in range(48, 88)} == {"block"}
    assert judged_addresses(pages.limit(0), outcomes.limit(0), RULES, stage).collect() == []


def test_main_text(spark, stage):
    def page(body: str) -> str:
        return f"<html><head><title>T</title><script>x='</p>'</script></head><body><nav><a href=/>Home</a></nav>{body}<footer>End</footer></body>"

    pages = [
        page("<article><h1>A &amp; b</h1><p>one\n <b>t</b>wo<br>three<p>four</article><div class='comments'><p>Nice</p></div>"),
        page("<article><p>only</p></article><div id=sidebar>more</div>"),
        page("<ul><li><a>x</a></li><li><a>y</a></li></ul><div><p>no article here</p></div>"),
        "plain &lt;text&gt;",
        "",
        None,
        "<p>unclosed <!-- gone",
    ]
    table = spark.createDataFrame([(k, "http://h.org/", x, "t") for k, x in enumerate(pages)], "page_id long, url string, html string, text string")
    found = {x.row.page_id: x.text for x in with_main_text(table, stage).collect()}
    assert [found[k] for k in range(7)] == ["A & b one two three four", "only", "no article here", "plain <text>", "", "", "unclosed"]
    assert with_main_text(table.limit(0), stage).collect() == []


def test_text_on_all_pages_of_a_host_is_left_out(spark, stage):
    def page(k: int) -> str:
        return f"<body><div>Read <b>our</b> offers</div><div>text {k}<br>of {k} <i>and</i> more</div><div>All rights kept</div>"

    # The pages of the second host are copies, and tell nothing about its template.
    rows = [(k, "http://a.org/", page(k)) for k in range(4)] + [(4, "http://a.org/", None)] + [(k, "http://b.org/", page(5)) for k in range(5, 9)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    found = {x.row.page_id: x.text for x in with_main_text(table, stage).collect()}
    whole = "Read our offers text 5 of 5 and more All rights kept"
    assert found == {k: f"text {k} of {k} and more" for k in range(4)} | {4: ""} | {k: whole for k in range(5, 9)}


@pytest.mark.parametrize(
    ("before", "text"),
    [
        ("<button>Share", "article"),
        ("<div><button>Share</div>", "article"),
        ("<select><option>a<option>b", "article"),
        ("<textarea>x", "article"),
        ("<iframe src=x>", "article"),
        ("<svg/>", "article"),
        ("<button-bar>", "article"),
        ("<button><div>Share</div></button><noscript><p>x</p></noscript>", "article"),
        ("<figure><img><figcaption>caption</figcaption></figure>", "caption article"),
    ],
)
def test_no_element_hides_the_text_after_it(before, text):
    tokens, pieces = page_slots(f"<head><title>T</title><body>{before}<p>article</p>")
    assert main_text(pieces, frozenset(content_slots(folded(tokens)))) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<body class='has-sidebar'><p>article</p>", "article"),
        ("<article class='post newsletter-archive'><p>article</p></article>", "article"),
        ("<form><div class='with sidebar'><article><p>article</p></article></div></form>", "article"),
        ("<div class='comments-open'><main><p>article</p><div class=share>Share</div></main></div>", "article"),
        ("<main><ul><li><a href=/1>one</a></li><li><a href=/2>two</a></li></ul></main>", "one two"),
        ("<p title=don't>it isn't</p><p title='a > b'>lost</p>", "it isn't lost"),
        ("<article><p>article</p></article><div class=comments><article><p>Nice</p></article></div>", "article"),
        ("<article><p>article</p></article><aside><article><p>Teaser</p></article></aside>", "article"),
        ("<div class=sidebar><p>more</p></div><p>article</p>", "article"),
    ],
)
def test_names_and_lists_do_not_hide_articles(page, text):
    tokens, pieces = page_slots(page)
    assert main_text(pieces, frozenset(content_slots(folded(tokens)))) == text


def test_lines_that_articles_share_stay(spark, stage):
    rows = [(f"http://a.org/{k}", f"<div>Our paper</div><article><h1>Summary</h1><p>By our staff<p>text {k}</article>") for k in range(4)]
    found = with_main_text(spark.createDataFrame(rows, "url string, html string"), stage).collect()
    assert {x.text for x in found} == {f"Summary By our staff text {k}" for k in range(4)}


def test_tags_with_many_open_quotes_take_no_longer():
    page = "<p " + "a='b' " * 5000
    assert page_slots(page)[1] == [("", page)]


def test_wrappers_get_repeated_and_optional_groups():
    one, two = folded(["<ul", "<li", "#li", "<li", "#li", "<p"]), folded(["<ul", "<li", "#li", "<h1", "<p"])
    assert one == ("<ul", "(<li #li)+", "<p")
    wrapper = aligned(one, two)
    assert wrapper[0] == "<ul" and wrapper[-1] == "<p" and any(x.endswith("?") for x in wrapper)


def test_nearest_vectors(spark, stage):
    dice = np.random.default_rng(5)
    vectors = dice.normal(size=(6000, 8)).astype(np.float32)
    vectors[100:130] = vectors[0]  # copies, more than a query returns
    rows = [(k, x.tolist()) for k, x in enumerate(vectors)]
    odd = [(9000, None), (9001, []), (9002, [0.0] * 8), (9003, [1.0, None] * 4), (9004, [float("nan")] * 8), (9005, [float("inf")] * 8), (9006, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for x in nearest_vectors(table, table.where("vec_id % 300 = 0"), stage).orderBy("query_id", "rank").collect():
        found.setdefault(x.query_id, []).append((x.vec_id, x.score))
    hits = 0
    for query in range(0, 6000, 300):
        apart = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        nearest = [int(k) for k in np.argsort(apart, kind="stable") if k != query][:10]
        hits += len({k for k, _ in found[query]} & set(nearest))
        assert all(score == apart[k] for k, score in found[query])
    assert len(found) == 20 and hits >= 190
    assert [k for k, _ in found[0]] == list(range(100, 110))
    assert nearest_vectors(table.limit(0), table.limit(0), stage).collect() == []


def test_vectors_travel_once_a_round(spark, stage, monkeypatch):
    """However many cells hold a node's neighbours, its vector goes to one of them."""
    sent, compare = [], PandasCogroupedOps.applyInArrow

    def counted(groups, *how):
        sides = [x._df for x in (groups._gd1, groups._gd2)]
        sent.append(sum(x.count() for x in sides if "vector" in x.columns))
        return compare(groups, *how)

    monkeypatch.setattr(PandasCogroupedOps, "applyInArrow", counted)
    monkeypatch.setattr(neighbours, "CELL_NODES", 32)
    vectors = np.random.default_rng(4).normal(size=(1000, 8)).astype(np.float32)
    nodes = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "node long, vector array<float>")
    edges = neighbours.neighbour_graph(stage(nodes), stage, rounds=2).collect()
    assert len(sent) == 2
    assert max(sent) <= 3 * len(vectors)  # the visitors, and the residents once for each party of visitors
    assert {x.node for x in edges} == set(range(len(vectors)))
    assert all(x.node != x.other for x in edges)


def test_rounds_count_only_new_neighbours(spark, stage, monkeypatch):
    """More rounds don't mean that all neighbours are gone through again."""
    vectors = np.random.default_rng(4).normal(size=(1000, 8)).astype(np.float32)
    nodes = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "node long, vector array<float>")
    counted, group = [], type(nodes).groupBy

    def grouped(table, *columns):
        if columns == ("node", "cell"):
            counted.append(table.count())
        return group(table, *columns)

    monkeypatch.setattr(type(nodes), "groupBy", grouped)
    monkeypatch.setattr(neighbours, "CELL_NODES", 64)
    neighbours.neighbour_graph(stage(nodes), stage, rounds=4, still=0)
    assert len(counted) == 4
    assert counted[0] == 2 * neighbours.DEGREE * len(vectors)
    assert sum(counted[1:]) < counted[0]
