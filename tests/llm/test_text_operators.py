"""Small worked cases and brute-force comparisons of the text operators; all texts are made up here."""

import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from tickerlake.llm import (byte_pairs, decontaminate, exact_dedup, language_id, quality, secret_scan, shingle_join,
                            token_counts, toxicity, url_filter)

DOCS = "doc_id long, text string, lang string, score double"
# Odd rows: null and empty texts, white space only, repeated rows, ties, a very long text.
ODD = [(1, None, "en", 0.0), (2, "", None, 0.1), (3, " \t\n", "en", None), (4, "a b c d", "en", 0.2), (4, "a b c d", "en", 0.2),
       (5, "ab cd", "de", 0.3), (6, "a  b c d", "en", 0.4), (7, "word " * 30_000, "en", 0.5), (8, "日本 é 'll 12", "fr", 0.6)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_exact_groups_match_grouping_in_python(odd, empty):
    groups = {}
    for doc_id, text, *_ in ODD:
        key = hashlib.sha256(re.sub(r"[\x20\x09-\x0D]", "", text or "").encode()).hexdigest()
        groups.setdefault(key, []).append((-len(text or ""), doc_id))
    want = [(i, min(g)[1], len(g), i == min(g)[1], k) for k, g in groups.items() for _, i in g]
    assert _rows(exact_dedup.exact_groups(odd)) == sorted(want, key=repr)
    assert exact_dedup.exact_groups(empty).count() == 0


def test_perfect_hash_is_minimal_and_rejects_strangers():
    words = np.random.default_rng(1).integers(0, 2**63, (5000, 4)).astype(np.uint64)
    levels, slots = exact_dedup.perfect_hash(words)
    assert sorted(slots) == list(range(5000)) and (exact_dedup.find_slots(levels, words) == slots).all()
    assert len(exact_dedup.perfect_hash(words[:0])[1]) == 0


def test_url_rules_and_model(spark):
    pages = spark.createDataFrame([
        (1, "http://WWW.Example.org/es/1?x"), (2, "https://m.example.org/en/12"), (3, "http://a.org/x"), (4, "http://b.com/de/1#t"),
        (5, "http://b.com/fr"), (6, None), (7, "no scheme"), (8, "http://notexample.net"), (9, "http://online-casino.example.net/bonus")],
        "page_id long, url string")
    labelled = spark.createDataFrame([(u, 1) for u in url_filter.BLOCKED_URLS] + [(u, 0) for u in url_filter.ALLOWED_URLS], "url string, blocked int")
    got = {r.page_id: r for r in url_filter.judge_urls(pages, labelled).collect()}
    assert [got[i].rule for i in range(1, 9)] == ["example.org/es/", "example.org/en/1", "org/", "com/de/", None, None, None, None]
    assert [got[i].verdict for i in (1, 2, 3, 4, 9)] == ["block", "block", "allow", "block", "block"]
    assert (got[1].host, got[1].path, got[6].host, got[7].path) == ("www.example.org", "/es/1", "", "")


def test_secret_spans(spark, odd, empty):
    key = "AKIA" + "ABCDEFGH12345678"  # made up for the test, as are all credentials here
    texts = ['é PASSWORD = "abcdef123456" end', f"x {key} y", "id 0123456789abcdef0 z", "token=short token: 'abcdefghijkl'",
             "see kJ8sQ2mZx9Lp4Vt7Rw3Yb6Nc1 now", "plain-words-in-a-long-path-name-2024", "f47ac10b-58cc-4372-a567-0e02b2c3d479"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.spans for r in secret_scan.secret_report(secret_scan.find_secrets(docs)).collect()}
    assert got == {0: "assign:2:26", 1: "access:2:22", 2: "hex:3:20", 3: "assign:12:32", 4: "entropy:4:29", 5: "", 6: ""}
    assert secret_scan.find_secrets(odd).count() == len(ODD) and secret_scan.find_secrets(empty).count() == 0


def test_window_entropy_equals_recount(spark):
    text = "aaaabbbbccccddddeeeeffff0123456789ABCDEFGHIJ"
    def bits(window):
        shares = np.unique(list(window), return_counts=True)[1] / len(window)
        return -(shares * np.log2(shares)).sum()
    want = max(bits(text[i:i + 20]) for i in range(len(text) - 19))
    docs = spark.createDataFrame([(text,)], "text string")
    assert abs(docs.select(secret_scan.window_entropy(docs.text)).first()[0] - want) < 1e-9


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary(byte_pairs.read_ranks())


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT.pattern, mergeable_ranks=vocabulary.ids, special_tokens={})


def test_new_pieces_are_looked_up_without_reading_the_whole_store(vocabulary, reference):
    class Store(dict):
        def __iter__(self):
            raise AssertionError("every text would cost as much as the store has pieces")

    vocabulary.pieces, vocabulary.older = {}, Store({"known": tuple(reference.encode_ordinary("known"))})
    assert vocabulary.encode("known words") == reference.encode_ordinary("known words")
    vocabulary.rest()


def test_encoding_appends_and_edits_match_plain_merging(vocabulary, reference):
    random.seed(1)
    parts = ["a", "b", " ", "  ", "\n", "é", "the", " ing", "'s", "1", "23", "!", "日", "\t"]
    for _ in range(500):
        text = "".join(random.choices(parts, k=random.randint(0, 14)))
        assert vocabulary.encode(text) == reference.encode_ordinary(text)
        tree, prefix = token_counts.CountTree(text, vocabulary), byte_pairs.PrefixTokens(vocabulary, text.encode())
        start = random.randint(0, len(text))
        end, new = random.randint(start, len(text)), "".join(random.choices(parts, k=2))
        tree.replace(start, end, new)
        assert tree.tokens == len(reference.encode_ordinary(text[:start] + new + text[end:]))
        prefix.replace(min(start, len(prefix.data)), min(end, len(prefix.data)), b"xy th")
        prefix.append(b"ing")
        assert prefix.tokens() == vocabulary.merge(prefix.data)


def test_documents_round_trip(odd, empty, reference):
    ranks = byte_pairs.read_ranks()
    got = _rows(byte_pairs.decode_documents(byte_pairs.encode_documents(odd, ranks), ranks))
    want = [(i, reference.encode_ordinary(t or ""), bytearray((t or "").encode())) for i, t, *_ in ODD]
    assert got == sorted(want, key=repr)
    assert byte_pairs.encode_documents(empty, ranks).count() == 0


def test_languages(spark, odd, empty):
    phrases = {"en": "the house and the garden of this town", "de": "das haus und der garten in dieser stadt"}
    rows = [(i, " ".join(random.Random(i).choices(phrases[k].split(), k=40)), k) for i in range(200) for k in [("en", "de")[i % 2]]]
    model = language_id.train_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = pa.array(["the town and this house", "die stadt und das haus", "12 34", None, ""])
    langs, scores = model.predict(texts)
    assert langs == ["en", "de", "und", "und", "und"] and ((scores >= 0) & (scores <= 1)).all()
    assert language_id.identify(odd, model).count() == len(ODD)
    assert language_id.identify(empty, language_id.train_model(empty)).count() == 0


def test_rare_languages_are_learned(spark):
    phrases = {"en": "the house and the garden of this town", "de": "das haus und der garten in dieser stadt"}
    rows = [(i, phrases["de" if i % 1000 == 3 else "en"], "de" if i % 1000 == 3 else "en") for i in range(10_000)]
    model = language_id.train_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"), most=60)
    assert model.predict(pa.array(["die stadt und das haus", "the town and this house"]))[0] == ["de", "en"]


def _components(rows, size, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        runs = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
        sets.append(runs or ({tuple(words)} if words else set()))
    label = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                label = [label[b] if x == label[a] else x for x in label]
    return sorted((rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if label[j] == label[i])) for i in range(len(rows)))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_groups_match_all_pairs(spark, empty, size, percent):
    draw = random.Random(7)
    base, passage = [f"w{draw.randint(0, 400)}" for _ in range(120)], [f"p{i}" for i in range(30)]
    rows = [(0, None), (1, ""), (2, "one two"), (3, "one  TWO"), (4, "ONE two three")]
    for i in range(5, 130):  # a large family of near copies, and texts that share a passage
        words = list(base) if i % 3 else passage + [f"w{draw.randint(0, 4000)}" for _ in range(draw.randint(1, 40))]
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(len(words))] = f"x{draw.randint(0, 30)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(map(tuple, shingle_join.near_groups(docs, size, percent).collect())) == _components(rows, size, percent)
    assert shingle_join.near_groups(empty, size, percent).count() == 0


def test_near_groups_store_each_set_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(shingle_join, "run_dir", lambda spark, name: str(tmp_path))
    rows = [(i, " ".join(f"w{i % 20}-{k}" for k in range(300)) + f" end{i}") for i in range(40)]
    groups = shingle_join.near_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    stored = sum(spark.read.parquet(str(f)).selectExpr("sum(size(tokens))").first()[0] or 0
                 for f in tmp_path.iterdir() if "tokens" in spark.read.parquet(str(f)).columns)
    assert stored < 1.5 * 40 * 299  # whole sets, and short lists of their least tokens
    assert groups.where("component_id = doc_id % 20").count() == 40


def test_passages_with_edits_are_found(spark, odd, empty):
    draw = random.Random(5)
    items = [(i, " ".join(f"w{draw.randint(0, 3000)}" for _ in range(30))) for i in range(40)] + [(90, "three short words"), (91, None), (92, "")]
    docs, want = [(1000, None), (1001, "they are three short words indeed")], {(1001, 90)}
    for i, text in items[:40]:
        words = text.split()
        for _ in range(i % 5):
            words[draw.randrange(len(words))] = "changed"
        docs.append((i, " ".join([f"w{draw.randint(0, 3000)}" for _ in range(50)] + words + ["end"] * 9)))
        want.add((i, i))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), benchmark)
    got = {(r.doc_id, r.item_id) for r in found.collect()}
    assert got <= want and len(got) >= 0.95 * len(want)
    assert decontaminate.find_passages(odd, benchmark).count() == 0
    assert decontaminate.find_passages(empty, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [6, 7, 9, 10, 12, 14, 15])
def test_short_passages_with_edits_are_all_found(size):
    draw = random.Random(size)
    def some(count):
        return [f"w{draw.randint(0, 3000)}" for _ in range(count)]
    items, docs = [some(size) for _ in range(60)], []
    for item in items:
        words = list(item)
        for _ in range(size // 5):
            at = draw.randrange(len(words))
            words[at:at + draw.randint(0, 1)] = some(draw.randint(0, 1))
        docs.append(" ".join(some(20) + words + some(20)))
    index = decontaminate.Items(list(range(60)), [" ".join(item) for item in items])
    found = {(text, item) for text, item, *_ in index.find(*decontaminate.word_hashes(pa.array(docs)))}
    assert found == {(i, i) for i in range(60)}


def test_passages_cut_at_both_ends_are_found_between_any_neighbours():
    draw = random.Random(3)
    items = [[f"w{draw.randint(0, 3000)}" for _ in range(30)] for _ in range(40)]
    index = decontaminate.Items(list(range(40)), [" ".join(item) for item in items])
    cut = [" ".join(item[3:-3]) for item in items]
    alone = {i for i in range(40) for _ in index.find(*decontaminate.word_hashes(pa.array([cut[i]])))}
    together = {(text, item) for text, item, *_ in index.find(*decontaminate.word_hashes(pa.array(cut)))}
    assert together == {(i, i) for i in alone} and len(alone) >= 38


@pytest.mark.parametrize("module, model, column", [(toxicity, toxicity.ToxicityModel, "toxic"), (quality, quality.QualityModel, "quality")])
def test_scorers_learn_and_take_odd_rows(odd, empty, module, model, column):
    draw = random.Random(9)
    def text(marked):
        words = [f"{draw.choice('bdfgklm')}{draw.choice('aeiou')}{draw.choice('nrst')}" for _ in range(draw.randint(30, 90))]
        for _ in range(6 if marked else 0):
            words[draw.randrange(len(words))] = "rotten" if column == "toxic" else "|||||||||"
        return " ".join(words)
    labels = np.array([i % 2 for i in range(240)])
    texts = [text(k) for k in labels]
    trained = model()
    trained.train(texts[:160], labels[:160])
    assert ((trained.scores(pa.array(texts[160:])) >= 0.5) == labels[160:]).mean() >= 0.9
    scored = toxicity.score_texts(odd, trained)
    assert scored.where("score between 0 and 1").count() == len(ODD) and toxicity.score_texts(empty, trained).count() == 0


class SmallBlocks:
    """Stands for a language model and refuses large blocks of text."""

    labels = ["en"]

    def predict(self, texts):
        assert sum(map(len, texts.to_pylist())) <= 1_000_000
        return ["en"] * len(texts), np.zeros(len(texts))


def test_languages_are_told_in_small_blocks(spark):
    docs = spark.createDataFrame([(i, "word " * 40_000) for i in range(12)], "doc_id long, text string").coalesce(1)
    assert language_id.identify(docs, SmallBlocks()).count() == 12
