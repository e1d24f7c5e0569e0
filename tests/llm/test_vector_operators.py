"""Vector joins, searches and URL rules, against brute force on rows built here."""

from __future__ import annotations

import numpy as np
from pyspark.sql.types import ArrayType, FloatType, IntegerType, LongType, StringType, StructField, StructType

from podium.llm import top_products as search
from podium.llm import vector_join as grid
from podium.llm.url_filter import judge_urls

SCHEMA = StructType(
    [StructField("vec_id", LongType()), StructField("embedding", ArrayType(FloatType())), StructField("label", IntegerType()), StructField("id", StringType())]
)


def vectors(spark):
    """Clusters of close vectors, copies, and rows that take no part."""
    random = np.random.default_rng(4)
    centres = random.normal(size=(12, 8))
    rows = [(i, (centres[i % 12] + random.normal(size=8) * 0.25).astype(np.float32).tolist(), i % 3, "x") for i in range(300)]
    rows += [(300 + i, rows[5][1], rows[5][2], "x") for i in range(20)]
    bad = [None, [0.0] * 8, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [None] + [1.0] * 7, [1.0] * 3, []]
    rows += [(400 + i, v, 1, "x") for i, v in enumerate(bad)] + [(450, rows[5][1], None, "x"), (None, rows[5][1], rows[5][2], "x")]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_near_vectors_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(grid, "BLOCK_ROWS", 16)
    rows, table = vectors(spark)
    usable = rows[:320]
    x = np.array([r[1] for r in usable], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    labels = np.array([r[2] for r in usable])
    linked = (x @ x.T >= 0.93) & (labels[:, None] == labels)
    np.fill_diagonal(linked, False)
    component = np.arange(320)
    for _ in range(320):
        component = np.minimum(component, np.where(linked, component, 999).min(1))
    found = {r.vec_id: r for r in grid.join_near_vectors(spark, table, 0.93).collect()}
    assert len(found) == len(rows) and linked.sum() > 500
    for i in range(320):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (linked[i].sum(), component[i], component[i] == i)
    for i in [*range(400, 407), 450]:
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert grid.join_near_vectors(spark, table.limit(0)).count() == 0


def test_each_length_of_vectors_is_joined(spark, monkeypatch):
    monkeypatch.setattr(grid, "BLOCK_ROWS", 4)
    monkeypatch.setattr(grid, "SPLIT_BITS", 1)
    random = np.random.default_rng(8)
    rows = []
    for length in (2, 5, 9):
        centres = random.normal(size=(4, length))
        rows += [(len(rows) + i, (centres[i % 4] + random.normal(size=length) * 0.2).astype(np.float32).tolist(), 1, "x") for i in range(60)]
    # Equal up to its last component, so that only the length keeps it apart.
    rows.append((len(rows), rows[0][1] + [0.0], 1, "x"))
    unit = [np.array(r[1], float) / np.linalg.norm(np.array(r[1], float)) for r in rows]
    links = [sum(i != j and len(a) == len(b) and a @ b >= 0.93 for j, b in enumerate(unit)) for i, a in enumerate(unit)]
    found = {r.vec_id: r.n_links for r in grid.join_near_vectors(spark, spark.createDataFrame(rows, SCHEMA), 0.93).collect()}
    assert [found[i] for i in range(len(rows))] == links and min(sum(links[k : k + 60]) for k in (0, 60, 120)) > 50


def test_distant_intervals_are_skipped(spark):
    flat = ", ".join(f"low{k} double, high{k} double" for k in range(3))
    # Twenty blocks side by side, ten to a partition; each touches the next one.
    rows = [(1, 3, (i // 10 << 33) + i % 10, i * 1.0, i + 0.9, 0.0, 0.0, 0.0, 0.0) for i in range(20)]
    boxes = spark.createDataFrame(rows, f"label int, dims int, block long, {flat}")
    blocks = [r[2] for r in rows]
    found = sorted(tuple(r) for r in grid._neighbour_blocks(boxes, 0.2).collect())
    assert found == sorted([(b, b) for b in blocks] + list(zip(blocks, blocks[1:])))


def test_top_products_match_a_full_sort(spark, monkeypatch):
    # Several tiles on both sides, each of several slices.
    monkeypatch.setattr(search, "TILE_VALUES", 64)
    monkeypatch.setattr(search, "CANDIDATE_SLICE", 7)
    monkeypatch.setattr(search, "QUERY_SLICE", 3)
    monkeypatch.setattr(search, "FAN_IN", 3)
    rows, table = vectors(spark)
    whole = {r[0]: np.floor(256 * np.array(r[1], float)).astype(int) for r in rows[:320]} | {401: np.zeros(8, int), 450: np.floor(256 * np.array(rows[5][1])).astype(int)}
    found = {}
    for r in search.top_products(table, table.where("vec_id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    for query in range(0, 320, 20):
        best = sorted((-int(whole[query] @ v), i) for i, v in whole.items() if i != query)[:5]
        assert found[query] == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert 400 not in found
    assert search.top_products(table.limit(0), table).count() == 0


def test_large_scores_stay_exact(spark):
    rows = [(1, [2.0**40, 1.0], 0, ""), (2, [2.0**14, 3.0], 0, ""), (3, [2.0**14, 4.0], 0, "")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = search.top_products(table, table.where("vec_id = 1"), k=1, levels=1).collect()
    assert [(r.vec_id, r.score) for r in found] == [(3, 2**54 + 4)]


def test_url_rules(spark):
    urls = {
        "https://a.EXAMPLE.org/es/1": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "http://example.org/en/12?x": ("example.org", "/en/12", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://notexample.com/de/#a": ("notexample.com", "/de/", "com/de/", "block"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://www.cheap-pills.net/a": ("www.cheap-pills.net", "/a", None, "block"),
        "http://cheap.net/pills.": ("cheap.net", "/pills.", None, "allow"),
        "http://x.net/?PHPSESSID=1": ("x.net", "/", None, "block"),
        "no scheme/fr/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(n, u, "x") for n, u in enumerate(urls)], "page_id long, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages).collect()}
    assert found == dict(enumerate(urls.values()))
    assert judge_urls(pages.limit(0)).count() == 0
