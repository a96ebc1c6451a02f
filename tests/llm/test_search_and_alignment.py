"""Approximate and lexical search and token alignment against brute force, on rows built for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict
from itertools import accumulate
from math import floor, log

import numpy as np
import pytest

from funnelkit.llm import lexical_search, posting_lists, token_alignment
from funnelkit.llm.text import tokenizer_path

RNG = np.random.default_rng(11)
#: Columns that clash with names the operators use themselves.
MORE = ", terms int, n string, pack int, score int, list int, place int"


def with_more(rows):
    return [(*row, 1, "x", 2, 3, 4, 5) for row in rows]


@pytest.fixture
def clustered():
    centres = RNG.normal(size=(30, 12))
    vectors = centres[RNG.integers(0, 30, 3000)] * RNG.uniform(0.5, 2, (3000, 1)) + 0.3 * RNG.normal(size=(3000, 12))
    vectors[100:400] = vectors[100]  # many copies of one vector
    return vectors


def test_near_vectors_are_found(spark, monkeypatch, clustered):
    monkeypatch.setattr(posting_lists, "LIST", 50)
    monkeypatch.setattr(posting_lists, "VECTORS", 64)
    rows = with_more([*((i, v.tolist()) for i, v in enumerate(clustered)), (0, clustered[0].tolist()), (5000, None), (5020, [float("nan")] * 12),
                      (5040, [None] * 12), (5060, [0.0] * 12), (None, clustered[1].tolist())])
    table = posting_lists.usable_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>" + MORE))
    found = defaultdict(list)
    for r in sorted(posting_lists.near_vectors(table.where("vec_id % 20 = 0"), table, 20).collect()):
        found[r.query_id].append((r["rank"], r.vec_id, r.score))
    products = (clustered[:, None] * clustered[::20]).sum(axis=2)
    hits = 0
    for q in range(0, 3000, 20):
        scores = products[:, q // 20]
        assert [r for r, _, _ in found[q]] == list(range(1, 21)) and q not in {v for _, v, _ in found[q]}
        assert all(np.isclose(s, scores[v], rtol=1e-12) for _, v, s in found[q])
        assert [(-s, v) for _, v, s in found[q]] == sorted((-s, v) for _, v, s in found[q])
        best = [v for v in np.lexsort((np.arange(3000), -scores)) if v != q][:20]
        hits += len({v for _, v, _ in found[q]}.intersection(best))
    assert len(found) == 150 and hits >= 0.9 * 20 * 150


def test_few_vectors_are_all_found(spark):
    table = spark.createDataFrame([(i, [float(i + 1), 1.0][:1 + i % 2]) for i in range(5)], "vec_id long, vec array<double>")
    assert {(r.query_id, r.vec_id) for r in posting_lists.near_vectors(table, table, 20).collect()} == {(i, j) for i in range(5) for j in range(5) if i != j}
    assert posting_lists.near_vectors(table.limit(0), table.limit(0), 20).count() == 0


def test_graph_finds_the_nearest_centroids(clustered):
    graph = posting_lists.CentroidGraph(posting_lists.balanced_centroids(clustered, 100))
    ids, far = graph.search(clustered[:500], 16)
    true = graph.distances(clustered[:500])
    assert (ids[:, 0] == true.argmin(axis=1)).mean() > 0.95
    assert np.allclose(far, np.take_along_axis(true, ids, 1), atol=1e-6) and all(len(set(row)) == 16 for row in ids.tolist())


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def term_counts(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def ranked(docs, items, k):
    counts = [(i, term_counts(text)) for i, text in docs]
    held = Counter(t for _, c in counts for t in c)
    n, length = sum(map(bool, held and [c for _, c in counts])), sum(c.total() for _, c in counts)
    for item, text in items:
        scores = []
        for i, c in counts:
            norm = 75 + 25 * c.total() * n // max(length, 1)
            score = sum(times * floor(1000 * log((2 * n + 2) / (2 * held[t] + 1))) * (1000000000 * c[t] // (1000 * c[t] + 12 * norm))
                        for t, times in term_counts(text).items() if t in c)
            if score:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


def test_lexical_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "TRIE", 300)
    monkeypatch.setattr(lexical_search, "TOGETHER", 7)
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 700)
    words = [f"w{i}" for i in range(60)] + ["É", "é", "A1", "x_y", "日本"]
    common = 1 / np.arange(1, len(words) + 1)
    docs = [(i, " ".join(RNG.choice(words, n, p=common / common.sum()))) for i, n in enumerate(RNG.integers(0, 30, 1500))]
    docs += [(2000 + i, "w1 w2 w3") for i in range(200)] + [(3000, None), (3001, ""), (3002, "zz! " * 5000)]
    items = [(i, " ".join(RNG.choice(words, n))) for i, n in enumerate(RNG.integers(0, 12, 40))] + [(100, None), (101, "unknown"), (102, "w1 W2 w3 w1")]
    table = spark.createDataFrame(with_more(docs), "doc_id long, text string" + MORE).repartition(4)
    asked = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, lexical_search.rank_documents(table, asked, 20).collect())) == sorted(ranked(docs, items, 20))
    assert lexical_search.rank_documents(table.limit(0), asked, 20).count() == lexical_search.rank_documents(table, asked.limit(0), 20).count() == 0


def aligned(texts, first, second):
    """What the alignment of these texts must give, from the libraries' ids and each token's bytes alone."""
    import sentencepiece
    from tokenizers import Tokenizer
    a, b = Tokenizer.from_file(first), sentencepiece.SentencePieceProcessor(model_file=second)
    a.encode_special_tokens = True
    alphabet = token_alignment.byte_level_alphabet()
    a_bytes = lambda i: bytes(map(alphabet.get, a.id_to_token(i)))
    b_bytes = lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
    found, held = [], Counter()
    for text in texts:
        sides = [(a.encode(" " + text, add_special_tokens=False).ids, a_bytes), (b.encode(text), b_bytes)] if text else []
        groups = defaultdict(lambda: ([], []))
        if text and all(b"".join(map(to_bytes, ids)) == (" " + text).encode() for ids, to_bytes in sides):
            ends = [list(accumulate(len(to_bytes(i)) for i in ids)) for ids, to_bytes in sides]
            common = sorted(set(ends[0]) & set(ends[1]))
            for side, (ids, _) in enumerate(sides):
                for i, end in zip(ids, ends[side]):
                    groups[next(c for c in common if c >= end)][side].append(i)
        found.append([groups[end] for end in sorted(groups)])
        held.update({(i, j) for x, y in found[-1] for i in x for j in y})
    highest = defaultdict(int)
    for (i, _), n in held.items():
        highest[i] = max(highest[i], n)
    for doc_id, groups in enumerate(found):
        links = [(i, j) for x, y in groups for i in x for j in y]
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (doc_id, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(links),
               sum(held[link] == highest[link[0]] for link in links), sum(held[link] for link in links),
               hashlib.sha256(written.encode()).hexdigest() if groups else "")


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(token_alignment, "PACK_BYTES", 2000)
    parts = [*"ab cde  \n\t\r'é日本🙂 　ß<|>sA\x00́x ", "<s>", "<|endoftext|>", "foo ", "the ", " und", "<0x41>"]
    texts = ["".join(RNG.choice(parts, n)) for n in RNG.integers(0, 40, 400)]
    texts += [None, "", " ", "  ", "x" * 3000, "日本語" * 300, "a▁b", "the same text", "the same text"]
    docs = spark.createDataFrame(with_more(enumerate(texts)), "doc_id long, text string" + MORE).repartition(4)
    files = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    assert sorted(map(tuple, token_alignment.align_tokens(docs, *files).collect())) == list(aligned(texts, *files))
    assert token_alignment.align_tokens(docs.limit(0), *files).count() == 0
