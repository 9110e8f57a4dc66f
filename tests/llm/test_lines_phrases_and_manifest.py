"""Repeated lines, collocations and hash trees against plain versions over small made-up tables."""

import random
import re
from collections import Counter, defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from eventlake.llm import collocations, line_runs, merkle

SPACE = " \t\n\x0b\x0c\r"
DOCS = "doc_id long, text string, lang string, key string, n long, _0 long"


def _small(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


# -- repeated lines ---------------------------------------------------------------------------
SHARED = "All rights reserved, ÄÖ Calendar Office"


def _rows_with_lines():
    draw = random.Random(4)
    pool = [f"line number {i} of the common pool" for i in range(12)] + ["short", ""]
    rows = [(i, "\n".join(draw.choices(pool, k=draw.randint(1, 9)))) for i in range(40)]
    rows += [(100, f"a\n {SHARED.replace('A', 'a')}\t"), (101, SHARED), (101, SHARED), (102, SHARED + "\r\n" + SHARED), (102, "own text\n" + SHARED)]
    rows += [(None, SHARED), (None, "only without an id, twice or more"), (None, "only without an id, twice or more"), (None, "only without an id, twice or more")]
    return rows + [(200, None), (201, ""), (202, "\n\n"), (203, (pool[0] + "\n") * 5_000)]


def _without_repeated_lines(rows, min_docs=3, min_chars=20):
    keys = [[_small(line.strip(SPACE)) for line in (text or "").split("\n")] for _, text in rows]
    holders = defaultdict(list)
    for (doc_id, _), of_doc in zip(rows, keys):
        for key in set(of_doc):
            holders[key].append(-1 if doc_id is None else doc_id)
    result = []
    for (doc_id, text), of_doc in zip(rows, keys):
        own = -1 if doc_id is None else doc_id
        gone = [len(k) >= min_chars and len(holders[k]) >= min_docs and own != max(holders[k]) for k in of_doc]
        kept = [line for line, g in zip((text or "").split("\n"), gone) if not g]
        result.append((doc_id, "\n".join(kept), len(gone), sum(gone)))
    return sorted(result, key=repr)


@pytest.mark.parametrize("batches", [1, 6])
def test_repeated_lines_stay_in_the_last_document(spark, batches):
    rows = _rows_with_lines()
    docs = spark.createDataFrame([(i, t, "x", "x", 0, 0) for i, t in rows], DOCS)
    found = line_runs.drop_repeated_lines(docs, batches=batches)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=repr) == _without_repeated_lines(rows)
    assert line_runs.drop_repeated_lines(docs.filter("false"), batches=batches).count() == 0


def test_runs_are_compacted_and_know_earlier_batches(spark):
    runs = line_runs.LineRuns(min_docs=3, fanout=2)
    sizes = []
    for i in range(5):
        text = f"seen in every batch of lines\nseen only in batch number {i}\n"
        line_runs.drop_repeated_lines(spark.createDataFrame([(i, text)], "doc_id long, text string"), batches=1, runs=runs)
        sizes.append([len(level) for level in runs.levels])
    assert sizes == [[1], [0, 1], [1, 1], [0, 0, 1], [1, 0, 1]]
    later = spark.createDataFrame([(2, "seen in every batch of lines\nnew")], "doc_id long, text string")
    resumed = line_runs.LineRuns(3, 2, runs.levels)
    assert [r.text for r in line_runs.drop_repeated_lines(later, runs=resumed).collect()] == ["new"]


# -- collocations -----------------------------------------------------------------------------
def _collocations(rows, longest, min_count, top):
    counts, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", _small(text or "")):
            found = re.findall(r"[^ \t]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(found[i : i + size]) for i in range(len(found) - size + 1))
    result = []
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = lambda p, q: len(p) < len(q) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
        scored = []
        for p, a in often.items():
            if any(inside(p, q) and 2 * b >= a for q, b in often.items()):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            result.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(result)


@pytest.mark.parametrize("longest, top", [(3, 2_000), (4, 7)])
def test_collocations_match_plain_counting(spark, monkeypatch, longest, top):
    monkeypatch.setattr(collocations, "FLUSH_WORDS", 500)
    draw = random.Random(8)
    words = "New York city Über über hall the THE of a-b naïve x".split()
    rows = []
    for i in range(120):
        text = "".join(draw.choice(words) + draw.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(40))
        rows.append((text + " New York city hall of fame\x1c", draw.choice(["en", "en", "de", None])))
    rows += [(None, "en"), ("", "fr"), (" .,; ", "fr"), ("one two", "fr"), ("the of " * 20_000, "en")]
    docs = spark.createDataFrame([(0, t, lang, "x", 0, 0) for t, lang in rows], DOCS)
    found = collocations.mine_collocations(docs, longest, 5, top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == _collocations(rows, longest, 5, top)
    assert collocations.mine_collocations(docs.filter("false")).count() == 0


def test_products_beyond_64_bits(spark, monkeypatch):
    """Counts as of a very large corpus: their squares times a million need over 64 bits."""
    big = 3_000_000_000_000
    counts = [("en", "", 0, 5 * big), ("en", "new", 1, big), ("en", "york", 1, big + 1), ("en", "new york", 2, big - 1)]
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: spark.createDataFrame(counts, "lang string, phrase string, size int, n long"))
    (row,) = collocations.mine_collocations(None).collect()
    assert row.score == 1_000_000 * (big - 1) ** 2 // (big * (big + 1))


# -- hash trees -------------------------------------------------------------------------------
def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _levels(digests):
    levels = [digests]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels, i):
    way = []
    for nodes in levels[:-1]:
        pair = range(i // 2 * 2, min(i // 2 * 2 + 2, len(nodes)))
        way.append(("".join(nodes[j] for j in pair if j < i), "".join(nodes[j] for j in pair if j > i)))
        i //= 2
    return way


@pytest.mark.parametrize("tier", [2, 12])
def test_proofs_match_a_tree_built_in_one_piece(spark, monkeypatch, tier):
    monkeypatch.setattr(merkle, "TIER", tier)  # small blocks give this small table several tiers
    rows = [(i, f"text {i}" if i % 5 else None, ["en", "de", None][i % 3] if i % 7 else "en") for i in range(75)]
    rows += [(None, "ä" * 50_000, "é"), (9, "twice", "en"), (9, "twice", "en"), (9, "another", "en"), (500, "", "zz")]
    docs = spark.createDataFrame([(i, t, lang, "kept", 0, 0) for i, t, lang in rows], DOCS)
    found = merkle.build_manifest(docs, ["doc_id", "lang", "text"], "lang", "doc_id", keep=["key"])
    assert found.columns == ["doc_id", "key", "leaf", "subroot", "root", "before", "after"]
    leaf = lambda row: _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2], row[1])))
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf(row)))
    langs = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = [_levels([digest for *_, digest in sorted(groups[lang])]) for lang in langs]
    top = _levels([tree[-1][0] for tree in trees])
    want = []
    for at, (lang, tree) in enumerate(zip(langs, trees)):
        for i, (known, doc_id, digest) in enumerate(sorted(groups[lang])):
            way = _siblings(tree, i) + _siblings(top, at)
            want.append((doc_id if known else None, "kept", digest, tree[-1][0], top[-1][0], [b for b, _ in way], [a for _, a in way]))
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    folded = found.select(merkle.fold_proof("leaf").alias("folded"), merkle.fold_proof(F.lit("0")).alias("forged"), "root")
    assert folded.filter("folded <> root or forged = root").count() == 0


def test_manifests_of_one_row_and_of_none(spark):
    one = spark.createDataFrame([(1, "a")], "doc_id long, lang string")
    (row,) = merkle.build_manifest(one, ["doc_id"], "lang", "doc_id").collect()
    assert row.leaf == row.subroot == row.root == _hash("1:1") and row.before == row.after == []
    assert merkle.build_manifest(one.filter("false"), ["doc_id"], "lang", "doc_id").count() == 0
