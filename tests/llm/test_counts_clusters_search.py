"""Token counts, clusters and ranked search against plain implementations, on small
tables built here, odd rows among them."""

import hashlib
import math
import os
import random
import re

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelake.llm import centroids, lexical, token_counts

WORDS = "river stone cloud paper green light under table seven ocean music field Ünder 光 don't 12,5".split()


def odd_texts():
    rng = random.Random(4)
    prose = lambda n: " ".join(rng.choices(WORDS, k=n))
    return [None, "", " ", "\n\n ", "<|endoftext|>", prose(30), prose(30).upper(), prose(900), prose(900),
            "x" * 3_000, "é" * 700 + " " + prose(200), " " * 2_500 + "end", "a  <|endoftext|>" * 200,
            prose(100) + "9" * 1_000 + prose(100), "😀 \n " * 300, "\t" + prose(400).replace(" ", "\r\n  "),
            "l'été don't we'll " * 90]


@pytest.mark.parametrize("chunk, overlap", [(100, 20), (257, 64), (100_000, 1_000)])
def test_token_counts_equal_those_of_whole_texts(spark, chunk, overlap):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = odd_texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], None, 2), (None, texts[8], None, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest string, n_tokens int").repartition(3)
    whole = Tokenizer.from_file(path)
    want = [(str(i), len((t or "").encode()), len(whole.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    found = token_counts.count_tokens(docs, path, chunk, overlap)
    assert found.columns == ["doc_id", "n_bytes", "n_tokens"]
    assert sorted((str(r.doc_id), r.n_bytes, r.n_tokens) for r in found.collect()) == sorted(want)


def test_token_counts_of_no_rows_and_of_another_kind_of_vocabulary(spark):
    folder, none = os.environ["TOKENIZER_DIR"], spark.createDataFrame([], "doc_id long, text string")
    assert token_counts.count_tokens(none, f"{folder}/byte_bpe_50k.json").count() == 0
    with open(f"{folder}/word_bpe_49k.json", "rb") as f, pytest.raises(ValueError):
        token_counts.fast(f.read())


def plain_clusters(rows, k, rounds, seed):
    named = sorted(rows, key=lambda r: (r[0] is None, hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest(), r[1]))
    centres = [v for _, v in named[:k]]
    nearest = lambda v: min((sum((a - b) ** 2 for a, b in zip(v, c)), i) for i, c in enumerate(centres))
    for _ in range(rounds):
        groups = {}
        for _, v in rows:
            groups.setdefault(nearest(v)[1], []).append(v)
        centres = [[sum(x) // len(groups[i]) for x in zip(*groups[i])] if i in groups else c for i, c in enumerate(centres)]
    return sorted((str(i), nearest(v)[1], nearest(v)[0], centres[nearest(v)[1]]) for i, v in rows)


@pytest.mark.parametrize("spread, clusters", [(2, 12), (60, 7), (60, 1_000)])
def test_clusters_equal_plain_search(spark, spread, clusters):
    """A small spread gives many ties between centroids, and equal ones."""
    rng = random.Random(spread)
    rows = [(i, [rng.randint(-spread, spread) / 4 + 0.1 for _ in range(3)]) for i in range(300)]
    rows += [(5, rows[5][1]), (None, rows[6][1]), (None, rows[6][1])]
    bad = [(900, None), (901, []), (902, [1.0, 2.0]), (903, [1.0, None, 2.0]), (904, [float("nan")] * 3),
           (905, [0.0, float("-inf"), 0.0]), (906, [1.0] * 4)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + bad], "vec_id long, embedding array<double>, cluster int")
    found = centroids.cluster(vectors, clusters, 3, 3, scale=4, seed=9)
    want = plain_clusters([(i, [math.floor(4 * x) for x in v]) for i, v in rows], clusters, 3, 9)
    assert sorted((str(r.vec_id), r.cluster, r.distance, r.centroid) for r in found.collect()) == want


def test_clusters_of_no_vectors(spark):
    none = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    found = centroids.cluster(none, 4, 2, 3)
    assert found.columns == ["vec_id", "cluster", "distance", "centroid"] and found.count() == 0


def test_search_for_centroids_skips_far_ones():
    at = np.array([[0], [10], [1_000], [1_010], [1_020]])
    search = centroids.NearestCentroid(at)
    best, distance = search(np.array([[5], [1_005], [-40], [1_015]]))
    assert best.tolist() == [0, 2, 0, 3] and distance.tolist() == [25, 25, 1_600, 25]


def plain_ranking(docs, items, k):
    """Every document scored for every item."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own = [(i, split(t)) for i, t in docs]
    N, L = sum(bool(w) for _, w in own), sum(len(w) for _, w in own)
    out = []
    for item in {i for i, _ in items}:
        terms = {w for i, t in items if i == item for w in split(t)}
        weight = {t: math.floor(1000 * math.log((2 * N + 2) / (2 * sum(t in w for _, w in own) + 1))) for t in terms}
        scored = []
        for doc, words in own:
            m = 50 + 50 * len(words) * N // L if L else 50
            score = sum(weight[t] * (10**9 * words.count(t) // (1000 * words.count(t) + 20 * m)) for t in terms.intersection(words))
            if score > 0:
                scored.append((-score, doc is not None, doc or 0))
        out += [(item, rank + 1, doc if known else None, -s) for rank, (s, known, doc) in enumerate(sorted(scored)[:k])]
    return sorted(out, key=str)


@pytest.mark.parametrize("size_of_tree, width", [(16_384, 8_192), (90, 3)])
def test_ranking_equals_scores_of_all_documents(spark, size_of_tree, width):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["Über", "光の", "X1"]
    text = lambda most: rng.choice([" ", ", ", "-"]).join(
        vocabulary[min(int(rng.expovariate(0.1)), 62)] for _ in range(rng.randint(0, most)))
    docs = [(i, text(40)) for i in range(400)]
    docs += [(1_000 + i, docs[3][1]) for i in range(150)] + [(2_000, None), (2_001, ""), (2_002, "w1 " * 9_000), (None, docs[3][1])]
    items = [(i, text(12)) for i in range(12)] + [(50, None), (51, "unseen"), (3, "w59 w58"), (None, "w1 w2 W2")]
    table = spark.createDataFrame([(*r, 0) for r in docs], "doc_id long, text string, score int").repartition(2)
    asked = spark.createDataFrame([(*r, "x") for r in items], "item_id long, text string, doc_id string")
    found = lexical.search(table, asked, 20, size_of_tree, width)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 20)


def test_tree_finds_the_best_of_many_branches():
    rng = np.random.default_rng(5)
    sets = [np.flatnonzero(rng.random(30) < 0.2) for _ in range(3_000)]
    sets = [s for s in sets if len(s)]
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    terms, counts = np.concatenate(sets), rng.integers(1, 5, sum(map(len, sets)))
    m = rng.integers(50, 200, len(sets))
    tree = lexical.TermTree(np.arange(len(sets)), m, starts, terms, counts, 30)
    assert len(tree.spans) > 50
    for _ in range(20):
        asked = rng.permutation(30)[:5]
        weights = rng.integers(0, 5_000, 5)
        scores = np.zeros(len(sets), np.int64)
        for i, s in enumerate(sets):
            for t, w in zip(asked, weights):
                if t in s:
                    scores[i] += w * lexical.saturated(counts[starts[i] + np.searchsorted(s, t)], m[i])
        top = np.lexsort((np.arange(len(sets)), -scores))[:10]
        ids, found = tree.best(asked, weights, 10, np.zeros(30, np.int64))
        assert ids.tolist() == top.tolist() and found.tolist() == scores[top].tolist()


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])])
def test_search_without_documents_items_or_terms(spark, docs, items):
    found = lexical.search(spark.createDataFrame(docs, "doc_id long, text string"),
                           spark.createDataFrame(items, "item_id long, text string"))
    assert found.count() == 0
