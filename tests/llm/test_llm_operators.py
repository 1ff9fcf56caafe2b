"""Operators for training text against brute-force versions, round trips and odd rows.

All texts, credentials and personal data here are made up for the tests.
"""

import base64
import gzip
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tagtide.llm import benchmark_overlap, chat_windows, ngram_join, repeated_passages
from tagtide.llm.graph import connected_components
from tagtide.llm.personal_data import find_personal_data, mask_personal_data
from tagtide.llm.secret_scan import find_secrets
from tagtide.llm.source_mixing import mix_sources
from tagtide.llm.spot_signatures import add_fingerprints, alike_fingerprints
from tagtide.llm.toxicity import NEGATION, REPORT, Lexicon, learn_lexicon, score_toxicity

ODD_TEXTS = [None, "", " \n\t", "one", "one", "é😀 ünï", "a" * 50_000, "x y " * 20_000, "!?!", "the the the the"]
WORDS = [a + b for a in "ka lo mi ne pu ra so ti".split() for b in "bel dor fan gur hil jem".split()]


def prose(seed, n=80):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "web", i, "kept") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score string")


def test_mixing_and_benchmark_take_odd_rows(odd, spark):
    assert mix_sources(odd).count() <= len(ODD_TEXTS)
    assert mix_sources(odd.limit(0)).count() == 0
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one")], "item_id long, text string")
    benchmark_overlap.find_benchmark_items(odd, items).count()
    assert benchmark_overlap.find_benchmark_items(odd.limit(0), items.limit(0)).count() == 0


def test_components(spark):
    chain = [(i, i + 1) for i in range(30)] + [(50, 40), (7, 7), (40, 45)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), 40: 40, 45: 40, 50: 40}


def test_size_estimates_do_not_grow_with_the_rounds_of_components(spark):
    found = connected_components(spark.range(300).selectExpr("id as a", "id + 1 as b"))
    assert found._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 2**40


@pytest.mark.parametrize("block", [1_000_000, 2_000])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", block)
    texts = {}
    for base in range(6):
        words = prose(base, 120).split()
        for copy in range(8):
            changed = list(words)
            for k in range(copy):
                changed[(k * 37 + copy) % 120] = f"new{copy}{k}"
            texts[len(texts)] = " ".join(changed)
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(116)} for i, t in texts.items()}
    links = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    got = ngram_join.near_duplicates(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_links for r in got} == {i: len(x) for i, x in links.items()}
    classes = {r.doc_id: r.class_id for r in got}
    assert all(classes[i] == classes[j] for i in links for j in links[i])


def test_repeated_passages_equal_a_scan(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_CHARS", 3_000)
    shared = prose(99, 60)
    texts = {i: f"{prose(i, 30)}\n{shared if i % 2 else ''}  {prose(i + 1, 30)}" for i in range(20)}
    seen, want = set(), {}
    for i, text in texts.items():
        words, gone = text.split(), set()
        for p in range(len(words) - 19):
            window = tuple(words[p : p + 20])
            gone |= set(range(p, p + 20)) if window in seen else set()
            seen.add(window)
        want[i] = " ".join(w for p, w in enumerate(words) if p not in gone)
    got = repeated_passages.remove_repeated_passages(spark.createDataFrame([*texts.items()], "doc_id long, text string").repartition(3))
    assert {r.doc_id: r.text for r in got.collect()} == want


def test_windows_are_dealt_once(spark):
    docs = spark.createDataFrame([(i, prose(i % 3, 40)) for i in range(6)], "doc_id long, text string")
    plan = repeated_passages.remove_repeated_passages(docs)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("MapInArrow run(") == 2  # one pass deals the windows, one removes words


def test_personal_data(spark):
    text = "write to a@b.com_x@y.org é +1 (499) 555-6503 card 4111 1111 1111 1111, 4111 1111 1111 1112, DE89 3704 0044 0532 0130 00 at 300.1.1.1 or 10.0.0.1"
    df = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = find_personal_data(df).first().personal_data
    assert Counter(s.kind for s in found) == {"email": 2, "phone": 1, "card": 1, "iban": 1, "ip": 1}
    assert [text[s.start : s.end] for s in found if s.kind == "email"] == ["a@b.com", "_x@y.org"]
    assert mask_personal_data(df).first().text.startswith("write to [EMAIL][EMAIL] é [PHONE] card [CARD], 4111")


def test_windows_around_one_phrase_fill_no_shard(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_CHARS", 20_000)
    hashes = {}
    for i in range(3000):  # a phrase with a low hash is the smallest n-gram of the windows around it
        words = repeated_passages.hash_words(repeated_passages.pa.array([prose(i, 6)], "large_string"), repeated_passages.TOKEN_BYTES, lower=False)
        hashes[int(repeated_passages.hash_windows(words.hashes, 6, seed=2)[0])] = prose(i, 6)
    phrase = hashes[min(hashes)]
    docs = spark.createDataFrame([(i, f"{prose(i, 20)} {phrase} {prose(i + 5000, 20)}") for i in range(1, 1000)], "id long, text string")
    sent = repeated_passages.deal_windows(docs, 20).where("shard >= 0")
    sizes = [r.n for r in sent.groupBy("shard").agg((F.sum(F.octet_length("hashes")) / 7).alias("n")).collect()]
    assert sum(sizes) == 999 * 27 and max(sizes) < 4 * sum(sizes) / len(sizes)


@pytest.mark.parametrize("after", ["", " Bitte zahlen", " BIC COBADEFF", " 2 items", " GB82 WEST 1234 5698 7654 32"])
def test_account_number_before_more_text(spark, after):
    for number in ("DE89370400440532013000", "DE89 3704 0044 0532 0130 00"):
        df = spark.createDataFrame([(1, f"an {number}{after}")], "doc_id long, text string")
        spans = [(s.start, s.end) for s in find_personal_data(df).first().personal_data if s.kind == "iban"]
        assert spans[0] == (3, 3 + len(number)) and len(spans) == 1 + ("GB82" in after)
        assert mask_personal_data(df).first().text == "an [IBAN]" + (" [IBAN]" if "GB82" in after else after)


def test_secrets_in_layers():
    secret = 'token = "abcdef123"'  # made up
    inner = base64.b64encode(secret.encode()).decode()
    packed = base64.b64encode(gzip.compress(inner.encode())).decode()
    assert [(f.kind, f.start, f.end) for f in find_secrets(f"é {secret}")] == [("assign", 2, 20)]
    for text, layers in ((inner, "base64"), (packed, "base64+gzip+base64"), ("%74oken%3Dabcdef99", "url")):
        assert [(f.start, f.end, f.layers) for f in find_secrets(f"a {text} b")] == [(2, 2 + len(text), layers)]


def test_every_copy_of_an_encoded_secret_has_a_span():
    code = base64.b64encode(b'token = "abcdef123"').decode()  # made up
    packed = base64.b64encode(gzip.compress(f"{code} and {code}".encode())).decode()
    for one in (code, packed):
        text = f"%41 {one} b {one} \\u0041 {one}"
        spans = [(f.start, f.end) for f in find_secrets(text)]
        assert spans == [(i, i + len(one)) for i in range(len(text)) if text.startswith(one, i)]


@pytest.mark.parametrize("before", ["", "-----BEGIN MESSAGE-----\n", "an_identifier_of_a_line\n"])
def test_secrets_in_wrapped_and_unusual_base64(before):
    secret = "token = abcdef123"  # made up
    for data in (f"\ufeffa\u00a0b\f{secret}".encode(), secret.encode("utf-16"), secret.encode("utf-16-be"), b"\xff\xfe\xfd " + secret.encode()):
        assert {f.kind for f in find_secrets(before + base64.b64encode(data).decode())} == {"assign"}
    noise = random.Random(1).randbytes(300).hex(" ")
    for data in (gzip.compress(f"{noise} {secret}".encode()), f"{'some words ' * 4}{secret} and {'more words ' * 9}".encode()):
        wrapped = base64.encodebytes(data).decode().rstrip("\n").replace("\n", "\r\n" if before else "\n")
        found = [f for f in find_secrets(f"{before}{wrapped}\nthe end") if f.kind == "assign"]
        assert any("\n" in f"{before}{wrapped}"[f.start : f.end] for f in found)


def test_chat_windows_read_back(spark):
    texts = ["</s>[INST] ok [/INST]", "a \\ b \\\\<|end|>", "<\\|turn|>", "", None, "long " * 50]
    rows = [(c, i, ("system", "user", "assistant")[min(i, 1 + i % 2)], t) for c in (1, 2) for i, t in enumerate(texts * 3)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(df, len, budget=600, history=150).orderBy("conv_id", "window").collect()
    turns = [t for w in windows for t in chat_windows.read_turns(w.text)[w.n_repeated :]]
    assert turns == [(r, t or "") for _, _, r, t in rows]
    learned = [chat_windows.unescape(w.text[s.start : s.end]) for w in windows for s in w.loss]
    assert learned == [t or "" for _, _, r, t in rows if r == "assistant"]
    assert len(windows) > 4 and all(len(w.text) == w.n_tokens <= 600 for w in windows)


def test_window_tokens_count_the_marks(tmp_path):
    """Tokens of the turns add up to those of the finished window."""
    ranks = [bytes([b]) for b in range(256)] + [b"<|", b"|>", b"><", b"|><|", b"end", b">\n", b"\n<"]
    path = tmp_path / "ranks"
    path.write_text("".join(f"{base64.b64encode(token).decode()} {i}\n" for i, token in enumerate(ranks)))
    count = chat_windows.TokenCounter(str(path))
    turns = [chat_windows.write_turn("user", t) for t in ("", "a", "b <|", "\n", " c ")]
    assert count("".join(turns)) == sum(map(count, turns))


def test_long_system_turn_is_repeated_where_it_fits():
    sizes = [70, 20, 20, 40, 20, 20]  # made-up turns, known by their sizes
    turns = [chat_windows._Turn("user" if i else "system", str(i), n) for i, n in enumerate(sizes)]
    windows = [([t.text for t in w], repeated) for w, repeated in chat_windows._windows(turns, budget=100, history=0)]
    assert windows == [(["0", "1"], 0), (["0", "2"], 1), (["3", "4", "5"], 0)]
    windows = [[t.text for t in w] for w, _ in chat_windows._windows([*turns, turns[1]._replace(text="6", tokens=30)], 100, 0)]
    assert windows[-1] == ["0", "6"]


def test_alike_fingerprints(spark):
    text = " ".join(f"the {w}" for w in prose(5, 60).split())
    texts = [text, text + " the end", prose(6), prose(7)]
    prints = add_fingerprints(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"))
    assert [r.likeness >= 0.8 for r in alike_fingerprints(prints).collect()] == [True]


def test_reported_and_negated_insults_are_read_alike(spark):
    reported = ["he said you idiot", 'he said: "you idiot"', '"you idiot", he said', '"you idiot!" he said']
    texts = [*reported, "they are not idiot or moron", "they are not idiot, you moron", "you idiot! he said no", "you idiot"]
    lexicon = Lexicon({}, {NEGATION: 0.0, REPORT: 0.0})
    scored = score_toxicity(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), lexicon)
    assert [round(r.score, 6) for r in scored.orderBy("doc_id").collect()] == [0, 0, 0, 0, 0, 0.9, 0.9, 0.9]


def test_toxicity_learns_stems_and_context(spark):
    rows = [(f"{prose(i)} grumbo{'aeiou'[i % 5]}k {prose(i + 500)}" if i % 4 == 0 else prose(i), int(i % 4 == 0)) for i in range(200)]
    lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["well grumbozz then", "a kind word", "you idiot", "they are not an idiot", "I will kill you", "how to kill a process"]
    scored = score_toxicity(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), lexicon)
    scores = [r.score for r in scored.orderBy("doc_id").collect()]
    assert scores[0] > 0.5 and scores[1] == 0 and scores[2] > scores[3] and scores[4] > 0.5 and scores[5] == 0


def test_labels_decide_about_denied_and_quoted_insults(spark):
    texts = ["they are not an idiot", "she said idiot", "you idiot"]
    for toxic in (0, 1):
        rows = [(f"{prose(i)}. {texts[i % 2]}", toxic) for i in range(60)] + [(f"{prose(i)} grumbo", 1) for i in range(60, 100)]
        lexicon = learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
        scored = score_toxicity(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), lexicon)
        assert [r.score >= 0.5 for r in scored.orderBy("doc_id").collect()] == [bool(toxic), bool(toxic), True]


def test_benchmark_paraphrase(spark):
    items = [(i, prose(1000 + i, 40)) for i in range(30)]
    changed = items[3][1].split()
    changed[::9] = ["other"] * len(changed[::9])
    docs = [(i, f"{prose(i, 50)} {text} {prose(i + 100, 50)}") for i, text in ((1, items[2][1]), (2, " ".join(changed)), (3, ""))]
    found = benchmark_overlap.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 2), (2, 3)}


def test_benchmark_items_of_common_words(spark):
    item, short = " ".join(f"often{i}" for i in range(40)), "often3 often9 ever"
    changed = item.replace("often7 ", "other ").replace("often20 ", "other ")
    held = {i: (item, short, changed)[i % 3] for i in range(0, 60)}
    docs = [(i, f"{prose(i, 50 + i % 8)} {held.get(i, '')} {prose(i + 100, 50)}") for i in range(120)]
    found = benchmark_overlap.find_benchmark_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, item), (2, short)], "item_id long, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, 2 if i % 3 == 1 else 1) for i in held}


def test_mixing_reaches_its_targets(spark):
    rows = [(i, "a b c d " * 5, "en" if i % 4 else "de", f"s{i % 3}", 40) for i in range(8000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    shares = {r.lang: r["count"] for r in mix_sources(docs).groupBy("lang").count().collect()}
    total = sum(shares.values())
    assert abs(total / 8000 - 0.5) < 0.03 and abs(shares["de"] / total - 0.15 / 0.7) < 0.03
