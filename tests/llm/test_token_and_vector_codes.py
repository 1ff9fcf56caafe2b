"""Byte-pair coding against the tokenizers library, token alignment and vector codes against brute force.

All texts are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagtide.llm import token_alignment, vector_codes
from tagtide.llm.byte_pair_coding import decode_tokens, encode_texts, load_coder

SIGNS = ["'", "s", "t", "re", "ll", " ", "  ", "\n", "\t", " ", "é", "1", "٣", "!", "<|endoftext|>", "<|endof", "a", "B", "😀", "é", "漢", "\x00", " "]
ODD_TEXTS = [None, "", " ", "a" * 3000, "ab " * 3000, "\n" * 500 + "x", "one", "one", "it's 'll they're'd", "<|endoftext|><|endoftext|>"]


@pytest.fixture(scope="module")
def byte_pairs():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def pieces():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(5)
    return ODD_TEXTS + ["".join(pick.choice(SIGNS) for _ in range(pick.randrange(40))) for _ in range(1500)]


def test_tokens_equal_the_library_and_read_back(spark, byte_pairs, texts):
    library = Tokenizer.from_file(byte_pairs)
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "id long, text string, token_ids string")
    rows = decode_tokens(encode_texts(docs, byte_pairs, read_back="copy"), byte_pairs, text="decoded").collect()
    assert [r.token_ids for r in rows] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.decoded for r in rows] == [r.copy for r in rows] == [r.text or "" for r in rows] == [t or "" for t in texts]
    assert encode_texts(docs.limit(0), byte_pairs).count() == 0


def test_forgotten_words_are_merged_again(byte_pairs, texts, monkeypatch):
    coder = load_coder(byte_pairs)
    before, _ = coder.encode([t or "" for t in texts], special=False)
    monkeypatch.setattr("tagtide.llm.byte_pair_coding.MAX_WORDS", 10)
    parts = [coder.encode([t or ""], special=False)[0] for t in texts]
    assert np.concatenate(parts).tolist() == before.tolist()
    assert load_coder(byte_pairs) is coder


def test_pieces_equal_the_library_and_words_are_cut_once(pieces, texts):
    texts = [t or "" for t in texts] + ["a ", "a  ", "a   b", " a", "   "]
    coder = token_alignment.PieceCoder(pieces)
    ids, offsets = coder.encode(texts)
    assert [ids[i:j].tolist() for i, j in zip(offsets, offsets[1:])] == SentencePieceProcessor(model_file=pieces).encode(texts)
    coder._words._encode = None  # no word is new any more
    again, _ = coder.encode(texts[::-1])
    assert sorted(again.tolist()) == sorted(ids.tolist())


def test_short_and_long_words_merge_alike(byte_pairs):
    draw = random.Random(3)
    words = ["".join(draw.choices("aaaethnr é", k=draw.randrange(1, 30))).encode() for _ in range(500)]
    coder = load_coder(byte_pairs)
    short, long = coder._merge_short(words), coder._merge_long(words)
    assert short[0].tolist() == long[0].tolist() and short[1].tolist() == long[1].tolist()


@pytest.mark.parametrize("piece", [1, 2, 7, 1000])
def test_merged_pieces_find_every_shared_end(piece):
    draw = np.random.default_rng(piece)
    for _ in range(100):
        a, b = (np.unique(draw.integers(0, 60, draw.integers(0, 40))) for _ in range(2))
        both = token_alignment.shared_ends(a, b, piece)
        assert a[both.a].tolist() == b[both.b].tolist() == np.intersect1d(a, b).tolist()
        a_cuts, b_cuts = token_alignment.merge_path(a, b, piece)
        work = np.diff(a_cuts) + np.diff(b_cuts)
        assert (work[:-1] == piece).all() and work.sum() == len(a) + len(b)


def _groups(a, b, coder, vocabulary, text):
    """Groups and links of one text, found by comparing all prefixes."""
    a_bytes = [coder.token_bytes[i] for i in a]
    b_bytes = [vocabulary.joined(np.array([i])) for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == b" " + text.encode():
        return [], []
    a_ends = {sum(map(len, a_bytes[: i + 1])): i for i in range(len(a))}
    b_ends = {sum(map(len, b_bytes[: i + 1])): i for i in range(len(b))}
    groups, links, i, j = [], [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        groups.append(f"{','.join(map(str, a[i : a_ends[end] + 1]))}|{','.join(map(str, b[j : b_ends[end] + 1]))}")
        i, j = a_ends[end] + 1, b_ends[end] + 1
        links.append((a[i - 1], b[j - 1]))
    return groups, links


@pytest.mark.parametrize("common_part", [1e-5, 0.02, 1.0])
def test_alignment_equals_brute_force(spark, tmp_dir, byte_pairs, pieces, texts, common_part):
    texts = [t if t is None else t[:200] for t in texts[:300]] + ["the cat and the dog"] * 20
    encoders = token_alignment.byte_pair_encoder(byte_pairs), token_alignment.piece_encoder(pieces)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "id long, text string, links long")
    token_alignment.align_tokens(docs, *encoders).write.parquet(f"{tmp_dir}/aligned")
    aligned = spark.read.parquet(f"{tmp_dir}/aligned")
    want = {}
    for i, text in enumerate(texts):
        a, b = (encode([text or ""]) for encode in encoders)
        want[i] = _groups(a.ids.tolist(), b.ids.tolist(), load_coder(byte_pairs), b.vocabulary, text)
    rows = aligned.collect()
    assert {r.id: r.groups for r in rows} == {i: ";".join(g) for i, (g, _) in want.items()}
    assert all(len(r.a_ids) == r.n_a == sum(r.a_sizes) and len(r.b_ids) == r.n_b == sum(r.b_sizes) for r in rows)
    counts = Counter(x for _, links in want.values() for x in links)
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    got = {r.id: tuple(r)[1:] for r in token_alignment.score_links(aligned, "id", common_part).collect()}
    assert got == {
        i: (len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x)) for i, (_, x) in want.items() if x
    }


def test_alignment_of_an_empty_table(spark, byte_pairs, pieces):
    docs = spark.createDataFrame([], "id long, text string")
    encoders = token_alignment.byte_pair_encoder(byte_pairs), token_alignment.piece_encoder(pieces)
    aligned = token_alignment.align_tokens(docs, *encoders)
    assert aligned.count() == token_alignment.score_links(aligned, "id").count() == 0


def test_search_finds_the_lowest_of_the_nearest_entries():
    draw = np.random.default_rng(1)
    for size in (1, 2, 64):
        entries = draw.integers(-3, 4, (size, 3))  # few values, so ties and equal entries are common
        parts = draw.integers(-5, 6, (2000, 3))
        apart = ((parts[:, None] - entries[None]) ** 2).sum(axis=2)
        index, error = vector_codes.Codebook(entries).nearest(parts)
        assert index.tolist() == apart.argmin(axis=1).tolist() and error.tolist() == apart.min(axis=1).tolist()


def test_codes_equal_brute_force(spark):
    draw = np.random.default_rng(2)
    vectors = {i: draw.normal(size=8).tolist() for i in range(300)} | {300 + i: [0.5] * 8 for i in range(20)}
    bad = [None, [None, *[0.0] * 7], [float("nan")] * 8, [float("inf"), *[0.0] * 7]]
    rows = [(i, v, "clash") for i, v in [*vectors.items(), *((-i, v) for i, v in enumerate(bad, 1))]]
    df = vector_codes.finite_vectors(spark.createDataFrame(rows, "id long, v array<double>, code string").repartition(5), "v")
    books = vector_codes.train_codebooks(df, "v", "id", parts=4, entries=10)
    whole = np.floor(np.array([*vectors.values()]) * 256).astype(int).reshape(-1, 4, 2)
    for part, book in enumerate(books):
        points = whole[:, part]
        entries = points[:10].copy()
        for _ in range(2):
            index = ((points[:, None] - entries[None]) ** 2).sum(axis=2).argmin(axis=1)
            entries = np.array([points[index == e].sum(axis=0) // (index == e).sum() if (index == e).any() else entries[e] for e in range(10)])
        assert book.entries.tolist() == entries.tolist()
    got = {r.id: (r.code, r.error) for r in vector_codes.encode_vectors(df, "v", books).collect()}
    near = [((whole[:, p][:, None] - b.entries[None]) ** 2).sum(axis=2) for p, b in enumerate(books)]
    codes = np.stack([n.argmin(axis=1) for n in near], axis=1)
    assert got == {i: (bytes(codes[k].tolist()).hex(), sum(int(n[k].min()) for n in near)) for k, i in enumerate(vectors)}


def test_codes_of_an_empty_table(spark):
    df = vector_codes.finite_vectors(spark.createDataFrame([(1, None)], "id long, v array<float>"), "v")
    books = vector_codes.train_codebooks(df, "v", "id")
    assert books == [] and vector_codes.encode_vectors(df, "v", books).count() == 0


@pytest.mark.parametrize("max_broadcast", [0, 100])
def test_group_totals(spark, max_broadcast):
    df = spark.createDataFrame([(i, None if i % 3 else i % 2, i) for i in range(50)], "id long, label long, error long")
    got = {r.id: r.total for r in vector_codes.with_group_total(df, "label", "error", "total", max_broadcast).collect()}
    groups = {i: None if i % 3 else i % 2 for i in range(50)}
    assert got == {i: sum(j for j in range(50) if groups[j] == groups[i]) for i in range(50)}
