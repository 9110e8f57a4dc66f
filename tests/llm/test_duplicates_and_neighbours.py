"""Near duplicates, connected groups and nearest neighbours against brute force."""

import random

import crawlkit as ck
import numpy as np
from pyspark.sql import functions as F

from eventlake.operators.components import connected_groups
from eventlake.llm.neighbours import nearest_neighbours
from eventlake.llm.ngram_join import near_duplicates, prefix_depth
from eventlake.llm.words import send_small_batches


def _shingles(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_scans_hold_few_texts_at_once(spark):
    send_small_batches(spark)
    assert ck.scan_batches(spark, 4_000) >= 4


def test_near_duplicates_match_all_pairs(spark):
    draw = random.Random(11)
    texts = []
    for group in range(12):
        base = [f"w{draw.randrange(5000)}" for _ in range(120)]
        for _ in range(draw.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(draw.choice([0, 1, 2, 4])):
                copy[draw.randrange(120)] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "  ", "two words", "two words", "two  words", "a b c d e", "a b c d f", "long " * 60_000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(0, texts[0], 0), (None, texts[1], 0)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string, n_links int")).collect()
    sets = [_shingles(t) for _, t, _ in rows]
    links = [[j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    assert sorted((str(r.doc_id), r.n_links) for r in got) == sorted((str(rows[i][0]), len(x)) for i, x in enumerate(links))
    group = list(range(len(rows)))
    for _ in rows:
        group = [min([group[i], *(group[j] for j in links[i])]) for i in range(len(rows))]
    classes = {r.doc_id: r.class_id for r in got if r.doc_id is not None}
    same = lambda values: {frozenset(k for k in values if values[k] == v) for v in values.values()}
    assert same(classes) == same({rows[i][0]: group[i] for i in range(len(texts))})
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefixes_are_as_long_as_the_recall_allows():
    depth = prefix_depth(0.8, 14, 0.998)
    recall = lambda k: 1 - (1 - 0.8**k) ** 14
    assert recall(depth) >= 0.998 > recall(depth + 1)


def test_connected_groups_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 64)] + [(100, 101), (102, 101), (7, 7), (200, 200), (None, 3)]
    rows = {r.node: r.root for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    assert rows == {i: 0 for i in range(65)} | {100: 100, 101: 100, 102: 100, 200: 200}


def _brute(vectors, query, k):
    others = [(float(np.sqrt(((np.array(v, float) - np.array(vectors[query], float)) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(others)[:k]]


def test_neighbours_of_few_vectors_are_exact(spark):
    rows = [(i, [float(i % 7), 1.0, float(i % 3)]) for i in range(60)]
    odd = [(100, None), (200, []), (300, [0.0, 0.0, 0.0]), (400, [float("nan"), 1.0, 1.0]), (500, [1.0, None, 1.0]), (600, [float("inf"), 1.0, 1.0]), (None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("rank", F.lit("clash"))
    out = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect()
    for query in (0, 20, 40):
        assert [r.vec_id for r in out if r.query_id == query] == _brute(dict(rows), query, 10)
    assert {r.query_id for r in out} == {0, 20, 40}
    few = nearest_neighbours(table.filter("vec_id < 4"), F.col("vec_id") == 0, k=10).collect()
    assert [r.vec_id for r in few] == _brute(dict(rows[:4]), 0, 10)
    assert nearest_neighbours(table.filter("false"), F.lit(True)).count() == 0


def test_rows_that_share_an_id_are_one_item(spark):
    rows = [(i, [float(i), 1.0]) for i in range(30)]
    table = spark.createDataFrame(rows + rows + [(7, [500.0, 1.0])], "vec_id long, embedding array<double>")
    out = nearest_neighbours(table, F.col("vec_id") % 10 == 0, k=4).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id) for r in out] == [(q, i) for q in (0, 10, 20) for i in _brute(dict(rows), q, 4)]


def test_neighbours_in_learned_partitions_reach_recall(spark):
    rng = np.random.default_rng(2)
    centers = rng.normal(size=(60, 16)) * 2
    data = {i: (centers[i % 60] + rng.normal(size=16)).tolist() for i in range(4000)}
    table = spark.createDataFrame(list(data.items()), "vec_id long, embedding array<double>")
    out = nearest_neighbours(table, F.col("vec_id") % 100 == 0).collect()
    hits = [len(set(_brute(data, q, 10)) & {r.vec_id for r in out if r.query_id == q}) for q in range(0, 4000, 100)]
    assert sum(hits) >= 0.9 * 10 * len(hits)
