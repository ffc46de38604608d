"""Neighbour search, sharding, mixing, scoring and token files on small made-up rows."""

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quarry.llm import components, mixing, posting_lists, sharding, suffix_tree, token_store
from quarry.session import ensure_checkpoint_dir
from tests.llm.test_texts import docs, sentence


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(1000, 1400)] + [(5, 5), (None, 3)]
    got = {r.node: r.root for r in components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {i: 100 for i in range(101, 161)} | {i: 7 for i in range(1000, 1400)}


def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32) * rng.uniform(0.5, 2, (1500, 1)).astype(np.float32)
    vectors[200:260] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2020, [0.0] * 16), (2040, [math.nan] * 16), (2060, [1.0]), (None, vectors[1].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {}
    for r in posting_lists.nearest_neighbours(table, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact, hits = vectors.astype(float) @ vectors.astype(float).T, 0
    assert set(got) == set(range(0, 1500, 20))
    for query, found in got.items():
        order = [i for i in np.lexsort((np.arange(1500), -exact[query])) if i != query][:10]
        hits += len({v for v, _ in found} & set(order))
        assert len(found) == 10 and all(abs(score - exact[query, v]) < 1e-9 for v, score in found)
    assert hits >= 0.9 * 10 * len(got)
    assert [v for v, _ in got[0]] == sorted(v for v, _ in got[0])
    assert posting_lists.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_shards_are_even_and_numbered(spark, scratch_dir):
    rows = [(i, "w" * (i % 300)) for i in range(2000)] + [(1, "same")] * 900 + [(None, None), (None, "")]
    got = sharding.assign_shards(docs(spark, rows), f"{scratch_dir}/map", 8).collect()
    assert len(got) == len(rows)
    load = Counter()
    for r in got:
        load[r.shard] += r["size"]
    assert max(load.values()) - min(load.values()) <= 301
    for shard in range(8):
        assert sorted(r.position for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    old = sharding.SlotMap.load(spark, f"{scratch_dir}/map", 1)
    sizes = {s: 10 for s in range(sharding.SLOTS)}
    grown = old.with_shards(9).rebalanced(sizes)
    moved = [s for s in range(sharding.SLOTS) if old.slots[s] != grown.slots[s]]
    assert grown.version == 3 and len(moved) < sharding.SLOTS / 4 and 8 in grown.slots
    assert sharding.assign_shards(docs(spark, []), f"{scratch_dir}/none", 8).count() == 0


def test_mixture_meets_its_targets(spark):
    rows = [(i, sentence(i, 5 + i % 200)) for i in range(900)] + [(1, sentence(1, 6))] * 40 + [(None, None), (7, "")]
    table = docs(spark, rows).withColumn("source", F.when(F.col("doc_id") % 5 > 0, (F.col("doc_id") % 5).cast("string")))
    drawn = mixing.draw_mixture(table, block=64, shards=8).collect()
    assert len(drawn) == len(rows) and all(r.taken <= 2 * r["size"] for r in drawn)
    for source in {r.source for r in drawn}:
        own = [r for r in drawn if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 1
    mixed = mixing.mixed_documents(table, block=64, shards=8)
    assert mixed.columns == table.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(r.taken for r in drawn)
    assert mixing.mixed_documents(table.limit(0)).count() == 0


def test_source_targets_share_out_what_full_sources_leave():
    got = mixing.source_targets({"a": 10, "b": 1000, None: 1000})
    assert got["a"] == 20 and math.isclose(sum(got.values()), 1.5 * 2010) and math.isclose(got[None], 2 * got["b"])
    quotas = mixing.split_quotas(np.array([7, 100, 0]), 5, np.random.default_rng(0))
    assert quotas.sum(0).tolist() == [7, 100, 0] and quotas.sum(1).max() - quotas.sum(1).min() <= 2


def test_suffix_tree_predicts_held_out_texts(spark, scratch_dir):
    rows = [(i, sentence(i, 80)) for i in range(300)] + [(1000, None), (1001, ""), (1002, "unseenword " * 3)]
    scored = {r.doc_id: r for r in suffix_tree.score_texts(docs(spark, rows), F.col("doc_id") < 250, f"{scratch_dir}/lm").collect()}
    counts = Counter(w for i, t in rows if i < 250 for w in t.split()) + Counter({"": 250})
    total = counts.total()
    for i, text in rows:
        words = (text or "").split() + [""]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in words)
        assert math.isclose(scored[i].base_score, base, rel_tol=1e-9) and scored[i].n_tokens == len(words)
        assert scored[i].n_known == sum(counts[w] > 0 for w in words) and scored[i].train_tokens == total
    assert scored[1002].score < 0 and abs(sum(scored[i].score / scored[i].base_score for i in range(250, 300)) / 50 - 1) < 0.1


def test_suffix_tree_reads_words_and_junctions_of_odd_texts(monkeypatch):
    # Made up: NUL characters, other white space, wide characters and words beyond 8 and 64 bytes.
    texts = ["x", None, "", " \t", "A\tbc\r\nDEF \xa0 g", "\x00 \x00\x00 É é", "w" * 300 + " " + "w" * 301 + " twelve_bytes", "end", "joined end"]
    monkeypatch.setattr(suffix_tree, "SLICE_BYTES", 20)
    batch = pa.RecordBatch.from_pydict({"text": texts, "training": [i != 7 for i in range(len(texts))]}).slice(1)
    got, expect = Counter(), Counter()
    for part in suffix_tree._count_terms([batch]):
        for row in part.to_pylist():
            got[row["kind"], row["term"]] += row["n"]
    for text, training in zip(*(batch.column(c).to_pylist() for c in ("text", "training"))):
        words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode().split()
        for before, word in zip([b"", *words], [*words, None]):
            head = b"\t" if word is None else (word + b" ")[:3]
            expect["junction", (before[-3:] + b"\n" + head).decode("latin-1")] += training
            if word is not None:
                expect["word", word.decode()] += training
    assert got == expect and got.keys() == expect.keys()
    packed = ["", "\x00", "\x00\x00", "é\nabc\xff", "1234567"]
    assert suffix_tree.unpack(suffix_tree.pack(packed)).to_pylist() == packed


def test_next_symbols_are_a_distribution(spark):
    ensure_checkpoint_dir(spark)
    counts = {"": {"a": 50, "b": 30, "c": 1}, "a": {"a": 2, "b": 48}, "ba": {"a": 30}}
    contexts = ("", "a", "z", "ba", "xa", "zz")
    grams = [(context + s, counts.get(context, {}).get(s, 0)) for context in contexts for s in "abc?"]
    score = {r.gram: r.score for r in suffix_tree.symbol_scores(spark.createDataFrame(grams, "gram string, n long")).collect()}
    for context in contexts:
        assert sum(10 ** score[context + s] for s in "abc?") <= 1 + 1e-9
    assert score["baa"] > score["aa"] and score["xab"] == score["ab"] and score["zza"] == score["a"]


def test_known_contexts_stay_known_in_a_larger_corpus(spark, monkeypatch, scratch_dir):
    # "qxjzvk" is made up; among two million other bytes its letters are rare.
    rows = [(i, "qxjzvk qxjzvk") for i in range(2)] + [(i, "some other words go here " * 400) for i in range(2, 202)] + [(999, "qxjzvk"), (1000, "qxjkvz")]
    train = F.col("doc_id") < 999
    scored = {r.doc_id: r.score for r in suffix_tree.score_texts(docs(spark, rows), train, f"{scratch_dir}/large").collect()}
    assert scored[999] > scored[1000] + 3
    # Looked up in memory or joined, scores are the same.
    for name in ("FREQUENT", "FREQUENT_JUNCTIONS", "HELD_GRAMS"):
        monkeypatch.setattr(suffix_tree, name, 3)
    for r in suffix_tree.score_texts(docs(spark, rows), train, f"{scratch_dir}/joined").collect():
        assert math.isclose(r.score, scored[r.doc_id], rel_tol=1e-9)


def test_token_store_round_trip(spark, scratch_dir):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [(i, sentence(i, i % 90) + " Été\t№5\n x") for i in range(300, 0, -1)] + [(7, "again"), (None, None), (400, ""), (401, "w" * 50_000)]
    token_store.write_store(docs(spark, rows), f"{scratch_dir}/store", file, 2)
    got = token_store.read_store(spark, f"{scratch_dir}/store").orderBy("start").collect()
    tokenizer = tokenizers.Tokenizer.from_file(file)
    want = Counter((i, tuple(tokenizer.encode(t or "", add_special_tokens=False).ids + [2])) for i, t in rows)
    assert Counter((r.doc_id, tuple(r.ids)) for r in got) == want
    start = 0
    for r in got:
        assert (r.start, r.n_tokens, r.crc32) == (start, len(r.ids), zlib.crc32(np.array(r.ids, "<u4").tobytes()))
        start += r.n_tokens
    assert [r.doc_id for r in got][1:] == sorted(i for i, _ in rows if i is not None)
    assert sorted(map(len, token_store.read_document(spark, f"{scratch_dir}/store", 7))) == sorted(r.n_tokens for r in got if r.doc_id == 7)
