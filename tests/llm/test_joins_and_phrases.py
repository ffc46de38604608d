"""Whitening, shingle overlap and phrase mining against brute-force versions on small made-up rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np

from quarry.llm import phrases, queries, shingle_join, whitening

LETTERS = {i: i + 32 for i in range(65, 91)}


def test_whitened_vectors_against_numpy(spark, scratch_dir):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors[100:200] = vectors[0]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 0.0, 0.0, 0.0, 0.0], "x"), (903, [math.inf] * 6, "x"), (904, [1.0, 2.0], "x"),
           (905, [math.nan] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, key string").repartition(4)
    for count_copies in (True, False):
        got = {r.vec_id: r for r in whitening.whiten(table, f"{scratch_dir}/{count_copies}", 4, count_copies).collect()}
        x = np.floor(vectors.astype(float) * 64) + 1_000_000
        fit = x if count_copies else np.unique(x, axis=0)
        centred = fit - fit.mean(axis=0)
        values, directions = np.linalg.eigh(centred.T @ centred / len(fit))
        want = (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert sorted(got) == list(range(300))
        found = np.array([got[i].whitened for i in range(300)])
        assert np.allclose(np.abs(found), np.abs(want), atol=1e-8)
        assert np.allclose(got[0].explained, values[::-1][:4] / values.sum())
        assert all(r.identity_error < 1e-9 and r.n == len(fit) for r in got.values())
        exact = [sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(v, fit.sum(axis=0))) for v in x]
        assert [int(got[i].deviation) for i in range(300)] == exact


def test_whitening_without_variance_or_rows(spark, scratch_dir):
    same = spark.createDataFrame([(1, [0.5, 1.0]), (1, [0.5, 1.0]), (None, [0.5, 1.0])], "vec_id long, embedding array<float>")
    assert [(r.whitened, r.n, r.deviation) for r in whitening.whiten(same, f"{scratch_dir}/same").collect()] == [([], 3, 0)] * 3
    assert whitening.whiten(same.limit(0), f"{scratch_dir}/none").count() == 0


def shingles(text, width=3):
    words = (text or "").translate(LETTERS).split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def overlap_components(rows):
    sets = {i: shingles(text) for i, text in rows}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def near_copies(seed, lengths, copies):
    """Texts and copies with a few words replaced, some over and some under the threshold."""
    rng = random.Random(seed)
    texts = []
    for length in lengths:
        base = [f"w{rng.randrange(400)}" for _ in range(length)]
        for _ in range(copies):
            text = list(base)
            for _ in range(rng.randrange(0, 2 + length // 25)):
                text[rng.randrange(length)] = f"x{rng.randrange(10 ** 6)}"
            texts.append(" ".join(text))
    return texts


def test_shingle_overlap_against_all_pairs(spark, monkeypatch):
    common = " ".join(f"c{i}" for i in range(12))
    texts = near_copies(1, [9, 10, 11, 12, 15, 20, 25, 33, 50, 80, 130, 400], 12) + [f"{common} only{i} once{i}" for i in range(40)]
    texts += [None, "", " \t\n", "one", "ONE", "one two", "One\ttwo", "one two three", "ünë two three", "ÜNË two three", "z " * 500, "z " * 9]
    rows = list(enumerate(texts, 100))
    table = spark.createDataFrame([(i, t, 0, "g") for i, t in rows], "doc_id long, text string, set_id int, group string").repartition(5)
    want = overlap_components(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(table).collect()} == want
    # The same when groups are cut into many blocks and overlaps counted in many fragments.
    monkeypatch.setattr(shingle_join, "BLOCK", 300)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.shingle_components(table).collect()} == want
    assert shingle_join.shingle_components(table.limit(0)).count() == 0
    twice = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, None)], "doc_id long, text string")
    found = Counter((r.doc_id, r.component_id) for r in shingle_join.shingle_components(twice).collect())
    assert found == {(None, 7): 1, (7, 7): 2, (None, None): 1}


def test_overlaps_counted_in_fragments(monkeypatch):
    memory = shingle_join.WordHashes()
    sets = [shingle_join.shingle_set(t, memory) for t in near_copies(5, [30, 60], 15)]
    want = {(i, j) for i in range(30) for j in range(i + 1, 30)
            if 100 * len(np.intersect1d(sets[i], sets[j])) >= 90 * len(np.union1d(sets[i], sets[j]))}
    for counted in (10 ** 6, 100):
        monkeypatch.setattr(shingle_join, "COUNTED", counted)
        assert set(zip(*(x.tolist() for x in shingle_join.linked_sets(sets)))) == want
        across = set(zip(*(x.tolist() for x in shingle_join.linked_sets(sets, 10))))
        assert across == {(i, j) for i, j in want if i < 10 <= j}


def best_phrases(rows, top, longest, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LETTERS)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            totals[lang or "und"] += len(words)
            for width in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + width]) for i in range(len(words) - width + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a >= count[p[i:i + k]]}
        ranked = []
        for p, a in frequent.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        found += [(lang, n, p.decode(), -a, left, right, totals[lang], -score) for n, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1)]
    return sorted(found)


def test_phrases_against_brute_force(spark, scratch_dir, monkeypatch):
    rng = random.Random(2)
    words = ["a", "b", "B", "c", "dé", "DÉ", "e f", "中文"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", ",", "\n", "\r\n"])
                                                      for _ in range(rng.randrange(60)))) for _ in range(300)]
    rows += [("en", "new york city hall " * 5)] * 4 + [("en", None), (None, ""), ("fr", "rare words"), ("en", "...")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, word string").repartition(6)

    def mined(name):
        return sorted(tuple(r) for r in phrases.collocations(table, f"{scratch_dir}/{name}", 40, 5, 8).collect())

    want = best_phrases(rows, 40, 5, 8)
    assert mined("plain") == want
    # The same with a map so small that most phrases pass it by chance.
    monkeypatch.setattr(phrases, "MAP_BITS", 64)
    assert mined("small") == want
    assert phrases.collocations(table.limit(0), f"{scratch_dir}/none").count() == 0


def test_queries_return_their_columns(spark, scratch_dir):
    root = f"{scratch_dir}/tables"
    spark.createDataFrame([(1, "a b c d", "en"), (2, "A b c d", None)], "doc_id long, text string, lang string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0])], "vec_id long, embedding array<float>").write.parquet(f"{root}/embeddings.parquet")
    assert [tuple(r) for r in queries.shingle_overlap_components(spark, root).orderBy("doc_id").collect()] == [(1, 2, 1), (2, 2, 1)]
    whitened = queries.whitened_embeddings(spark, root)
    assert dict(whitened.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double",
                                     "explained": "double", "identity_error": "double"}
    assert [(r.vec_id, r.component, r.n, round(abs(r.whitened), 9), round(r.explained, 9)) for r in whitened.orderBy("vec_id").collect()] == [
        (1, 1, 2, 1.0, 1.0), (2, 1, 2, 1.0, 1.0)]
    found = queries.phrase_collocations(spark, root)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"] and found.count() == 0


def test_long_texts_are_stored_in_short_rows(spark, scratch_dir):
    table = spark.createDataFrame([("en", "one two three. " * 5000)], "lang string, text string")
    _, found = phrases.frequent_phrases(table, f"{scratch_dir}/long")
    assert sorted((len(r.words), r.n) for r in found.collect()) == [(2, 5000), (2, 5000), (3, 5000)]
    for width in (1, 2, 3):
        rows = spark.read.parquet(f"{scratch_dir}/long/length_{width}")
        assert max(len(r.words) for r in rows.collect()) < 2 * phrases.ROW
