"""Word-end tokens, token alignment and spelling variants against plain versions.

All texts are made up for the tests, odd characters and deliberate slips included.
"""

import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tickerlake.llm import alignment, pair_index, spelling

TEXTS = ["", " ", "Don't STOP, we'll see 12345!", "<|endoftext|>hi<|startoftext|> a<|ENDOFTEXT|>", "ΑΣ ΟΔΟΣ Σ İstanbul ẞ",
         "a\x1cb \x1d\x85c\xa0d　e", "漢字かな 한국어 ①② ٣٤", "👩‍👩 é ́x", "aaaa" * 200, "x▁y <s> <0x41>", "a\x00b\r\n\tz  "]


@pytest.fixture(scope="module")
def encoder():
    return pair_index.PairEncoder(pair_index.read_model())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def _lists(found):
    return [found.tokens[a:b].tolist() for a, b in zip(found.ends, found.ends[1:])]


def test_pair_index_equals_the_library(encoder, library):
    want = library.encode_batch(TEXTS, add_special_tokens=False)
    got = _lists(encoder.encode(TEXTS))
    assert got == [w.ids for w in want]
    assert [encoder.decode(ids) for ids in got] == [library.decode(ids, skip_special_tokens=False) for ids in got]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text("abAБΣσé́'strell<|> \n12漢😀/w>", max_size=40), max_size=8))
def test_pair_index_equals_the_library_on_any_text(encoder, library, texts):
    assert _lists(encoder.encode(texts)) == [w.ids for w in library.encode_batch(texts, add_special_tokens=False)]


def test_word_tokens_of_a_table_with_odd_rows(spark, library):
    rows = [(1, None, "x"), (1, "again", "y"), (2, "", None), (3, "again", "z")]
    docs = spark.createDataFrame(rows, "doc_id int, text string, tokens string")
    model = pair_index.read_model()
    got = pair_index.decode_documents(pair_index.encode_documents(docs, model), model).collect()
    ids = library.encode("again", add_special_tokens=False).ids
    assert sorted((r.doc_id, r.tokens) for r in got) == [(1, []), (1, ids), (2, []), (3, ids)]
    assert pair_index.encode_documents(docs.limit(0), model).collect() == []


def _plain_alignment(texts):
    """Tokens, groups and links of each text by walking over the byte ranges of both tokenizers' tokens."""
    a, b = alignment.byte_level(alignment.read_models()[0]), alignment.piece_level(alignment.read_models()[1])
    out = []
    for x, y in zip(a.encode(texts), b.encode(texts)):
        if not len(x) or not len(y):
            x, y = x[:0], y[:0]
        ends = [np.cumsum(t.sizes[ids]).tolist() for t, ids in ((a, x), (b, y))]
        spans = [list(zip([0, *e], e, ids.tolist())) for e, ids in zip(ends, (x, y))]
        links = [(p, q) for s, e, p in spans[0] for u, v, q in spans[1] if s < v and u < e]
        cuts, groups = sorted(set(ends[0]) & set(ends[1])), []
        for start, end in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for s, e, i in side if start < e <= end) for side in spans))
        out.append((len(x), len(y), groups, links))
    return out


def test_alignment_equals_a_walk_over_byte_ranges(spark, tmp_path):
    texts = [*TEXTS, None, "Again and again, internationalisation.", "Again and again, internationalisation."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    alignment.align_documents(docs, alignment.read_models()).write.parquet(str(tmp_path / "aligned"))
    aligned = spark.read.parquet(str(tmp_path / "aligned"))
    got = {r.doc_id: r for r in alignment.link_totals(aligned, ["doc_id", "n_a", "n_b", "n_links", "n_shared", "groups"]).collect()}
    want = _plain_alignment([t or "" for t in texts])
    counts, best = Counter(link for *_, links in want for link in links), defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    assert len(got) == len(texts)
    for i, (n_a, n_b, groups, links) in enumerate(want):
        shared = sum(len(a.split(",")) * len(b.split(",")) for a, b in (g.split("|") for g in groups))
        assert tuple(got[i]) == (i, n_a, n_b, len(links), shared, ";".join(groups), sum(counts[x] == best[x[1]] for x in links),
                                 sum(counts[x] for x in links))


@settings(max_examples=100, deadline=None)
@given(st.integers(1, 6), st.integers(1, 6), st.integers(1, 6), st.data())
def test_sparse_product_equals_dense(n, k, m, data):
    left, right = (np.array(data.draw(st.lists(st.lists(st.booleans(), min_size=w, max_size=w), min_size=h, max_size=h)), int)
                   for h, w in ((n, k), (k, m)))

    def sparse(dense):
        return alignment.Incidence(np.append(0, np.cumsum(dense.sum(1))), np.nonzero(dense)[1], dense.shape[1])

    product = np.zeros((n, m), int)
    for rows, columns, values in sparse(left).times(sparse(right)):
        product[rows, columns] = values
    assert (product == left @ right).all()
    turned = sparse(left).transposed()
    assert (turned.starts == sparse(left.T).starts).all() and (turned.columns == sparse(left.T).columns).all()


def _plain_variants(counts):
    near = {w: {v for v in counts if v != w and _one_edit(w, v)} for w in counts}
    form = {}
    for word, others in near.items():
        first = min(others, key=lambda v: (-counts[v], v), default=None)
        if first and counts[first] >= 10 * counts[word]:
            form[word] = first
    rows = set()
    for word in counts:
        root = word
        while root in form:
            root = form[root]
        rows.add((word, form.get(word), root, counts[word], len(near[word]), counts.get(form.get(word))))
    return rows


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_variants_equal_all_pairs(spark):
    counts = {"aabbaab": 2, "aabaab": 30, "abbaab": 3, "aabbaabb": 400, "aabbaacb": 40, "aabbaaab": 4000, "baabbaab": 4, "lonely": 1,
              "époques": 20, "epoques": 200, "époque": 2000, "aaaaaaa": 5, "aaaaaaaa": 50, "aaaaaaaaa": 500, "aaaaaaaaaa": 5000}
    got = spelling.variant_groups(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert {tuple(r) for r in got} == _plain_variants(counts) and len(got) == len(counts)
    assert spelling.variant_groups(spark.createDataFrame([], "word string, n long")).collect() == []


def test_letter_runs_of_odd_rows(spark):
    texts = [None, "", "Éclairs ÉCLAIRS short", "Straße_Internet́Explorer9", "word " * 3 + "X" * 5000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = sorted((i, run.translate(lower)) for i, t in enumerate(texts) for run in re.findall("[A-Za-zÀ-ÿ]+", t or "") if len(run) >= 7)
    assert sorted(map(tuple, spelling.letter_runs(docs).collect())) == want
