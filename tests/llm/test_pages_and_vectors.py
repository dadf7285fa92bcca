"""Pages, URLs, shards and embeddings, on small and odd rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from chargecast.llm.embedding_duplicates import descend, embedding_duplicates
from chargecast.llm.graph import connected_components
from chargecast.llm.main_text import extract_main_text, page_text
from chargecast.llm.queries import files_per_shard
from chargecast.llm.sharding import lookup_table, place_on_shards, write_shards
from chargecast.llm.url_rules import judge_urls

PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div>
<{0}><h1>Tea &amp;  cakes</h1><p>First <b>long</b> paragraph of the article, with words.<p>Second one<br>goes on &#8211; here.
<div class="ad">Buy now</div><form><input><label>Mail</label></form><p>Short.</p></{0}>
<aside>Related</aside><div id="comments"><p>A reader's long comment that says many things about tea.</p></div>
<footer>&copy; site</footer></body></html>"""
TEXT = "Tea & cakes\nFirst long paragraph of the article, with words.\nSecond one goes on – here.\nShort."


@pytest.mark.parametrize("tag", ["article", "main", "div", "section"])
def test_article_is_extracted_without_its_surroundings(tag):
    assert page_text(PAGE.format(tag)) == TEXT


def test_text_beside_the_largest_container_stays():
    long = "A paragraph of the text that goes on for quite a while, so that it is dense, and then some more. " * 8
    page = f"""<html><body><div class="top"><a href="/">Home</a> <a href="/x">Shop</a></div><div class="content">
    <h1><a href="#">Tea</a></h1><p>What it is.</p><div class="text"><p>{long}</p><p>{long}</p></div>
    <div class="more"><p>A last word.</p></div><div class="links"><h3>See</h3><a href="/a">Coffee and cocoa</a></div></div>
    <div><a href="/terms">Terms of use</a></div></body></html>"""
    assert page_text(page).split("\n") == ["Tea", "What it is.", long.strip(), long.strip(), "A last word."]


LONG = "A sentence of the article that goes on for quite a while, so that there is much text for few tags. " * 4


@pytest.mark.parametrize("inside", [
    '<h2 id="social-effects">Effects</h2>', '<p id="notice-period">A month.</p>',
    '<section id="related-work"><p>Others wrote before.</p></section>', '<div class="search-results-explained">How it works.</div>'])
def test_names_of_sections_are_no_marks(inside):
    words = re.sub("<[^>]*>", "", inside)
    assert page_text(f"<body><article><p>{LONG}</p>{inside}</article></body>") == f"{LONG.strip()}\n{words}"


@pytest.mark.parametrize("outside", [
    '<div id="header">Site</div>', '<div class="sidebarLeft">More</div>', '<div id="cookieBanner">We use cookies</div>',
    '<ins class="adsbygoogle">Buy</ins>', '<article class="comment"><p>A reader writes.</p></article>',
    '<div class="x comment-list"><div>A reader writes.</div></div>', '<div role="navigation">Home</div>'])
def test_marked_containers_are_left_out(outside):
    for page in ("<body>{0}<main><p>{1}</p></main></body>", "<body><div><p>{1}</p></div>{0}</body>"):
        assert page_text(page.format(outside, LONG)) == LONG.strip()
    if "header" not in outside:
        assert page_text(f"<body><main><p>{LONG}</p>{outside}</main></body>") == LONG.strip()


def test_title_and_lead_beside_the_article_stay():
    page = f"<body><div><h1>Tea</h1><p>What it is.</p><article><p>{LONG}</p></article></div></body>"
    assert page_text(page).split("\n") == ["Tea", "What it is.", LONG.strip()]


def test_density_alone_tells_text_from_unmarked_menus():
    menu = "<div>" + "".join(f'<div><i><a href="/{i}">A place to go {i}</a></i></div>' for i in range(60)) + "</div>"
    text = f"<div><p>{LONG}</p><p>{LONG}</p></div><div><p>Short end.</p></div>"
    found = page_text(f"<body>{menu}<div>{text}</div>{menu}</body>").split("\n")
    assert found == [LONG.strip(), LONG.strip(), "Short end."]  # the end is dense by its neighbours


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<div"), (4, "u", "plain  text"), (5, "u", "<p>" * 3000 + "deep"),
            (6, "u", "<nav>only a menu</nav>"), (7, "u", PAGE.format("article")), (7, "u", PAGE.format("article"))]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, text string")
    got = [(r["page_id"], r["text"], r["n_chars"]) for r in extract_main_text(frame).orderBy("page_id").collect()]
    assert [g[1] for g in got] == ["", "", "", "plain text", "deep", "", TEXT, TEXT]
    assert all(len(text) == n for _, text, n in got)
    assert extract_main_text(frame.limit(0)).count() == 0


def test_longest_rule_decides(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x", "block"), (None, "/", "block")]
    urls = {
        "http://Example.NET/en/1?q": ("example.net", "/en/1", "example.net/en/", "allow"),
        "http://a.example.net/en/xy": ("a.example.net", "/en/xy", "a.example.net/en/x", "block"),
        "http://other.net/": ("other.net", "/", "net/", "block"),
        "http://other.net": ("other.net", "", None, "allow"),
        "http://othernet/en/": ("othernet", "/en/", None, "allow"),
        "http://x.net?/en/": ("x.net", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "://": ("", "", None, "allow"), "x://É.net/": ("É.net", "/", "net/", "block"),
        "http://" + "a." * 3000 + "net/" + "p" * 5000: ("a." * 3000 + "net", "/" + "p" * 5000, "net/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] * 2, "page_id long, url string, verdict string")
    frame = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = judge_urls(pages, frame).collect()
    assert len(got) == 2 * len(urls)
    for row in got:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == urls[row["url"]]
    assert judge_urls(pages.limit(0), frame).count() == 0
    assert {r["verdict"] for r in judge_urls(pages, frame.limit(0)).collect()} == {"allow"}


def test_pages_without_address_are_split_over_tasks(spark):
    """Nine of ten URLs are null; no task may join them all."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
        pages = spark.range(0, 60_000, 1, 12).selectExpr("id", "IF(id % 10 = 0, concat('http://h', id, '.net/'), NULL) AS url")
        judged = judge_urls(pages, rules).withColumn("task", F.spark_partition_id())
        sizes = [r["count"] for r in judged.groupBy("task", "verdict").count().collect()]
        assert sum(sizes) == 60_000 and max(sizes) < 30_000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_larger_tables_get_more_files_per_shard(spark):
    path = os.path.join(tempfile.mkdtemp(), "docs")
    spark.range(1000).selectExpr("id AS doc_id", "repeat(string(id), 9) AS text").repartition(3).write.parquet(path)
    docs = spark.read.parquet(path)
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
    assert files_per_shard(docs, 4) == 1 and files_per_shard(docs, 4, size // 20) in (5, 6)
    assert files_per_shard(docs.limit(0), 4) == 1


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = lookup_table(names, 1009)
    sizes = [table.count(i) for i in range(10)]
    assert max(sizes) - min(sizes) <= 1
    fewer = lookup_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 0.1 * 1009
    with pytest.raises(ValueError):
        lookup_table(["a", "a"])
    docs = spark.range(2000).selectExpr("IF(id % 50 = 0, NULL, id) AS doc_id", "string(id) AS text", "'x' AS shard")
    placed = place_on_shards(docs, names, 1009)
    assert placed.count() == 2000 and placed.groupBy("shard").count().agg({"count": "max"}).first()[0] < 270
    path = os.path.join(tempfile.mkdtemp(), "shards")
    write_shards(docs, path, names, files=2, size=1009)
    back = spark.read.parquet(path)
    assert sorted(r["text"] for r in back.collect()) == sorted(str(i) for i in range(2000))
    assert back.select("shard").distinct().count() == 10


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(5, i) for i in range(6, 60)] + [(7, 7), (200, 199), (199, 200), (None, 3)]
    got = {r["id"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{i: 100 for i in range(100, 141)}, **{i: 5 for i in range(5, 60)}, 199: 199, 200: 199}


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = []
    for group, copies in enumerate([1] * 300 + [2] * 20 + [150]):
        centre = rng.normal(size=16)
        rows += [(centre + rng.normal(size=16) * 0.03, group % 2) for _ in range(copies)]
    random.Random(1).shuffle(rows)
    data = [(i, [float(v) for v in vector], label) for i, (vector, label) in enumerate(rows)]
    odd = [None, [], [0.0] * 16, [math.nan] * 16, [None] + [1.0] * 15, [math.inf] * 16, [1.0] * 8]
    data += [(1000 + i, vector, 1) for i, vector in enumerate(odd)] + [(2000, data[0][1], None)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_duplicates(frame).collect()}
    assert len(got) == len(data)
    unit = np.array([v / np.linalg.norm(v) for v, _ in rows])
    labels = np.array([label for _, label in rows])
    links = (unit @ unit.T >= 0.98) & (labels[:, None] == labels[None, :])
    assert [got[i]["n_links"] for i in range(len(rows))] == (links.sum(axis=1) - 1).tolist()
    smallest = np.arange(len(rows))
    while (nearer := np.where(links, smallest, len(rows)).min(axis=1)).tolist() != smallest.tolist():
        smallest = nearer
    assert [got[i]["component_id"] for i in range(len(rows))] == smallest.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in got if i >= 1000)
    assert embedding_duplicates(frame.limit(0)).count() == 0


def test_large_groups_joined_by_a_single_link_are_one(spark):
    rng = np.random.default_rng(5)
    pairs, copies = 6, 500
    # Cosines of 0.98 reach 11.48 degrees: of two groups in a plane, only one vector each is so near the other group.
    degrees = np.concatenate([rng.uniform(-4, -1, size=(pairs, copies)), np.tile([0, 11.4], (pairs, 1)),
                              rng.uniform(12.5, 15, size=(pairs, copies))], axis=1)
    unit = np.zeros((degrees.size, 2 * pairs))
    plane = np.repeat(np.arange(pairs), degrees.shape[1])
    unit[np.arange(len(unit)), 2 * plane] = np.cos(np.radians(degrees.ravel()))
    unit[np.arange(len(unit)), 2 * plane + 1] = np.sin(np.radians(degrees.ravel()))
    frame = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(unit)],
                                  "vec_id long, embedding array<double>, label int")
    got = {r["vec_id"]: r for r in embedding_duplicates(frame).collect()}
    assert [got[i]["n_links"] for i in range(len(unit))] == ((unit @ unit.T >= 0.98).sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(unit))] == (plane * degrees.shape[1]).tolist()


def test_descents_find_the_nearest_vectors(spark):
    """Random parts show each vector an eighth of the others at a time; neighbours of neighbours lead to the nearest."""
    unit = np.random.default_rng(3).normal(size=(1000, 3))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    vectors = spark.createDataFrame([(i, 1, v.tobytes()) for i, v in enumerate(unit)], "vec_id long, part long, vector binary")
    groups = vectors.selectExpr("vec_id", "vec_id AS component")
    seeds = vectors.selectExpr("explode(array(-1L, -2L, -3L)) AS hub", "vec_id")
    cosines = unit @ unit.T
    np.fill_diagonal(cosines, -1)
    nearest, graph, recalls = cosines.argmax(axis=1), None, []
    for turn in range(4):
        graph = descend(graph, groups, vectors, seeds.where(F.lit(turn == 0)), 8)
        found = {(r["vec_id"], r["near_id"]) for r in graph.collect()}
        recalls.append(np.mean([(i, int(n)) in found for i, n in enumerate(nearest)]))
    assert recalls[0] < 0.6 and recalls[-1] > 0.98
