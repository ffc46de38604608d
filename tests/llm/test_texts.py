"""Near duplicates, decontamination, personal data, toxicity and page text on small made-up rows."""

import hashlib
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from quarry.llm import decontamination, page_text, personal_data, simhash, toxicity

DOCS = "doc_id long, text string, lang string, source string, n_chars long, root string, score string"
WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()


def docs(spark, rows):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", "y") for i, t in rows], DOCS)


def sentence(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def test_fingerprint_against_definition():
    for text in ("", None, "One", "a b\tc", "É " + sentence(1, 90), "x " * 200_000):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        assert simhash.fingerprint(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_masks_cover_every_pair_within_the_radius():
    rng = np.random.default_rng(0)
    masks = simhash.covering_masks(4)
    for _ in range(2000):
        flipped = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
        assert any(flipped & mask == 0 for mask in masks)


def test_close_pairs_join_what_brute_force_joins(monkeypatch):
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 2 ** 63, 12, dtype=np.uint64)
    prints = np.unique([int(c) ^ sum(1 << int(b) for b in rng.choice(40, rng.integers(0, 9), replace=False)) for c in centres for _ in range(60)]).astype(np.uint64)
    label = np.arange(len(prints))
    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    while (new := np.array([label[row].min() for row in near])).tolist() != label.tolist():
        label = new
    for block in (4096, 16):
        monkeypatch.setattr(simhash, "BLOCK", block)
        node, root = simhash.close_pairs(prints, 4)
        found = dict(zip(node.view(np.uint64).tolist(), root.view(np.uint64).tolist()))
        groups = [found.get(p, p) for p in prints.tolist()]
        assert len(set(zip(groups, label.tolist()))) == len(set(groups)) == len(set(label.tolist()))


def test_near_duplicates_keep_one_of_each_group(spark):
    long = sentence(3, 3000)
    rows = [(5, long), (3, long + " end"), (3, long + " end"), (9, sentence(4, 50)), (None, sentence(4, 50)), (7, None), (8, ""), (2, "x")]
    found = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs(spark, rows)).collect()}
    assert found == {(5, 3), (3, 3), (9, 9), (None, 9), (7, 7), (8, 7), (2, 2)}
    kept = simhash.keep_one_each(docs(spark, rows))
    assert kept.columns == docs(spark, rows).columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 7, 9]
    assert simhash.keep_one_each(docs(spark, rows).limit(0)).count() == 0


def test_decontamination_finds_windows_and_short_items(spark):
    item, short = " ".join(WORDS[:12]), "Only three words"
    bench = spark.createDataFrame([(1, item), (2, short), (3, None), (4, ""), (None, "far away")], "item_id long, text string")
    rows = [(1, "so " + " ".join(WORDS[:10]).upper().replace(" ", ", ") + " end"), (2, "has ONLY-three words, only three words"), (3, " ".join(WORDS[:9])),
            (4, None), (5, ""), (5, item), (6, "far away")]
    got = sorted((r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in decontamination.overlap_report(docs(spark, rows), bench).collect())
    assert got == [(1, 12, 10, [1]), (2, 7, 6, [2]), (3, 9, 0, []), (4, 0, 0, []), (5, 0, 0, []), (5, 12, 12, [1]), (6, 2, 0, [])]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs(spark, rows), bench).collect()) == [3, 4, 5, 6]
    assert decontamination.drop_contaminated(docs(spark, rows), bench.limit(0)).count() == len(rows)


def test_passages_against_brute_force(spark):
    items = [(1, sentence(1, 14)), (2, sentence(2, 10)), (3, sentence(3, 4)), (4, "alpha beta")]
    texts = [" ".join(sentence(i + k, n) for k in range(3)) + " " + sentence(i % 4, 14) for i, n in enumerate((0, 1, 2, 3, 4, 5, 7, 9, 10, 11, 40))] + ["", None]
    found = decontamination.find_passages(docs(spark, enumerate(texts)), spark.createDataFrame(items, "item_id long, text string"))
    want = {}
    for text in filter(None, texts):
        words, hits = text.split(), {}
        for item, passage in items:
            passage = passage.split()
            n = min(10, len(passage))
            for start in range(len(words) - n + 1):
                if any(words[start:start + n] == passage[i:i + n] for i in range(len(passage) - n + 1)):
                    hits.setdefault((start + 1, n), set()).add(item)
        if hits:
            want[hashlib.md5(text.encode()).hexdigest()] = (sorted(hits), sorted(set().union(*hits.values())))
    assert len(want) > 5 and {r.text_key: ([tuple(s) for s in r.spans], sorted(r["items"])) for r in found.collect()} == want
    # Expressions with lambda functions are not compiled: exploding one would write the whole text again for each of its runs.
    exploded = [line for line in found._jdf.queryExecution().executedPlan().toString().splitlines() if "Generate" in line and "words#" in line]
    assert exploded and not any("lambda" in line for line in exploded)


def test_words_are_runs_of_letters_digits_and_characters_beyond_ascii(spark):
    texts = [f"A{chr(c)}B" for c in (*range(0x250), 0x2028, 0x3000, 0xFFFD, 0x1F600, 0x10FFFF)] + ["", None, " ", "É1 é_2"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", decontamination.words(F.col("text")).alias("words"))
    for text, words in rows.collect():
        assert words == re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), text


def test_personal_data_maps_disguises_back():
    # Made-up addresses and numbers.
    cases = [("mail a.b@c.example now", "email", "a.b@c.example"), ("mail ann (at) site [dot] example", "email", "ann (at) site [dot] example"),
             ("card 4111 1111 1111 1111", "card", "4111 1111 1111 1111"), ("call +44 20 7946 0958", "phone", "+44 20 7946 0958"),
             ("at 10.0.0.1 or 10.0.0.300", "ip", "10.0.0.1"), ("to ｊoe＠site.example", "email", "ｊoe＠site.example"),
             ("four" + " one" * 15, "card", "four" + " one" * 15), ("look at site.example", None, ""), ("", None, ""),
             ("on one nine two dot one six eight dot one dot one now", "ip", "one nine two dot one six eight dot one dot one"),
             ("call +44 20 seven nine 46 0958", "phone", "+44 20 seven nine 46 0958"), ("call plus 44 20 7946 0958", "phone", "plus 44 20 7946 0958"),
             ("card 4111 one one one one 1111 1111", "card", "4111 one one one one 1111 1111"),
             ("call +44 20 7946 0958 one day", "phone", "+44 20 7946 0958"), ("one 10.0.0.1", "ip", "10.0.0.1"),
             ("to ann at mail.site dot example", "email", "ann at mail.site dot example")]
    for text, kind, part in cases:
        plain = personal_data.find_plain(text)
        found = personal_data.written(plain + personal_data.find_disguised(text, plain))
        assert found == (f"{kind}:{text.index(part)}:{text.index(part) + len(part)}" if kind else ""), text
    # The second letter is Cyrillic: as written, the address starts after it.
    lookalike = "to jоe@site.example"
    plain = personal_data.find_plain(lookalike)
    assert personal_data.written(plain + personal_data.find_disguised(lookalike, plain)) == "email:3:19,email:5:19"
    assert personal_data.mask(lookalike) == "to [email]"
    assert personal_data.mask("mail a.b@c.example now") == "mail [email] now" and personal_data.mask(None) is None


def test_disguised_spans_among_very_many_plain_ones():
    # The second letter of the made-up address is Cyrillic.
    text = "jоe@site.example " + "10.2.3.4 , " * 50_000
    plain = personal_data.find_plain(text)
    assert len(plain) == 50_001 and personal_data.written(personal_data.find_disguised(text, plain)) == "email:0:16"


def test_toxicity_learns_made_up_insults(spark):
    # "grumblefoot" and "wartnose" are made up for the test.
    rows = [(i, sentence(i, 60) + (" grumblefoot " + sentence(i, 5) + " wartnose" if i % 4 == 0 else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(None, 1), (1, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs(spark, rows), labels)
    scored = {r.doc_id: r.predicted for r in toxicity.score_documents(docs(spark, rows + [(900, None), (901, "")]), model).collect()}
    assert all(scored[i] == int(i % 4 == 0) for i in range(300, 400)) and scored[900] == scored[901] == 0
    kept = toxicity.drop_toxic(docs(spark, rows), model)
    assert kept.columns == docs(spark, rows).columns and kept.count() == 300
    untrained = toxicity.fit(docs(spark, rows), labels.limit(0))
    assert toxicity.drop_toxic(docs(spark, rows), untrained).count() == 400


def test_toxicity_windows_cover_the_running_text():
    text = "Extraordinariness 2024 in  a\nline " + "无空格的文本" * 20
    running = toxicity.running_text(text)
    found = list(toxicity.windows(running))
    assert running.startswith(b" extraordinariness 2024 in a line ") and running.endswith("文本 ".encode())
    assert found[0] + b"".join(w[toxicity.WINDOW - toxicity.STEP:] for w in found[1:]) == running
    assert list(toxicity.windows(toxicity.running_text(None))) == []


@pytest.mark.parametrize("insult", ["extraordinarygrumblefoot", "40917 28356", "无空格的坏词语在此处"])
def test_toxicity_reads_ends_of_words_digits_and_text_without_spaces(spark, insult):
    # The insults are made up for the test; each ordinary text holds the harmless counterpart.
    harmless = {"e": "extraordinarylandscapes", "4": "10422 77301", "无": "无空格的好文本在这里"}[insult[0]]
    rows = [(i, sentence(i, 40) + f" {insult if i % 4 == 0 else harmless} " + sentence(i + 1, 20)) for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)], "doc_id long, toxic int")
    score = toxicity.fit(docs(spark, rows), labels).scorer()
    assert sum((score(text) >= 0.5) == (i % 4 == 0) for i, text in rows[300:]) >= 95


@pytest.mark.parametrize("page, text", [
    ("<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One<b>two</b>\n three<p>four<div class='ad'>Buy</div></article><footer>F</footer>", "A & B Onetwo three four"),
    ("<div class='post-12'><p>Long enough text here</p></div><div class='sidebar'>More</div><script>var a='</p>';</script>", "Long enough text here"),
    ("<p>" + "İ" * 30 + "</p><SCRIPT>var a;</Script>Text after the script<style>b</style> and more", "İ" * 30 + " Text after the script and more"),
    (None, ""), ("", ""), ("no markup", "no markup"), ("<!-- open", "")])
def test_main_text(page, text):
    assert page_text.main_text(page, None) == text


def test_hosts_vote_on_the_container(spark):
    body = "<div class='lead{0}'>{1}</div><div class='wrap'><div class='links'>{2}</div></div>"
    rows = [(i, "http://h.example/" + str(i), body.format(i, sentence(i, 30), "short")) for i in range(20)]
    rows += [(50, "http://h.example/x", body.format(1, "brief", sentence(1, 40))), (51, None, None)]
    got = {r.page_id: r.text for r in page_text.extract_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[3] == sentence(3, 30) and got[50] == "brief" and got[51] == ""
