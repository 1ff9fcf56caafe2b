"""Toxicity scores from a weighted finite-state grammar over clauses.

Three steps are composed, each reading what the one before wrote:

1. the *lexicon* turns words into classes: insult, threat, target, negation, report;
2. the *clause machine* reads the classes of one clause and weighs each insult or threat by its
   context: it counts less after a negation, which covers joined insults up to the next target, and
   less if the clause reports speech, before or after the quote. A threat counts only together with a target;
3. the *document score* is the probability that at least one clause is toxic.

Insults are words or stems (a word's first letters). Their weights are learned from labelled
texts, so that the grammar follows the vocabulary and the languages of the corpus. So is how much a
negated or reported insult counts: where the labels call such texts clean, it can't make a text toxic.

Null and empty texts score 0. Equal texts have equal scores. Input columns other than the text are
carried through unchanged; a column whose name clashes with a result is replaced.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagtide.llm.batches import add_text_results
from tagtide.llm.words import TOKEN_BYTES, hash_words, text_slices

INSULT, THREAT, TARGET, NEGATION, REPORT = 1, 2, 3, 4, 5

#: Function words of the grammar in English, German, French and Spanish.
CLASS_WORDS = {
    THREAT: "kill hurt destroy beat burn töten umbringen verletzen zerstören tuer détruire brûler matar destruir quemar",
    TARGET: "you your yours he she him her they them du dich dir euch ihr tu toi vous ils elles tú te usted ustedes ellos",
    NEGATION: "not never no nicht nie kein keine pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote claimed called quoted sagte schrieb nannte behauptete dit écrit déclaré dijo escribió llamó",
}

#: Insults that need no labels, and the probability that a text holding one is toxic.
KNOWN_INSULTS = (
    "idiot moron imbecile fool stupid dumb loser scum trash garbage vermin clown jerk coward pathetic worthless disgusting "
    "dummkopf trottel vollidiot abschaum versager imbécile crétin débile connard idiota imbécil estúpido basura"
)
KNOWN_WEIGHT = 0.9

#: How much a negated and a reported toxic word count, before labelled texts are seen.
CONTEXT_FACTORS = {NEGATION: 0.6, REPORT: 0.7}
#: Labelled texts that these factors weigh as much as.
FACTOR_TEXTS = 5
#: Probability that a threat with a target is toxic.
THREAT_WEIGHT = 0.8

#: Lengths of the stems that are tried, in letters. A whole word ends in ``WORD_END``.
STEM_LENGTHS = (4, 5, 6)
WORD_END = "$"
#: Labelled texts that the lexicon is learned from, at most; also the number of patterns weighed.
MAX_LABELLED = 20_000
MAX_PATTERNS = 5_000
#: A pattern is kept if chance explains its toxic texts with at most this probability.
MAX_CHANCE = 1e-7
#: Share of the toxic texts that must hold a pattern, so that copies of one text don't make its words patterns.
MIN_SHARE = 0.02
#: A toxic text stops supporting further patterns when this many have been found in it.
ENOUGH_PATTERNS = 3

_CLAUSE_ENDS = np.zeros(256, bool)
_CLAUSE_ENDS[list(b".!?;\n")] = True
_WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Lexicon:
    """Insult patterns with the probability that a text holding one is toxic, and the factor of each context."""

    insults: dict[str, float]
    factors: dict[int, float] = field(default_factory=CONTEXT_FACTORS.copy)


def _patterns(text: str) -> set[str]:
    found = set()
    for word in set(_WORD.findall(text.lower())):
        found.add(word + WORD_END)
        found.update(word[:n] for n in STEM_LENGTHS if len(word) > n)
    return found


def _count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with each pattern, toxic and clean, added up for a batch before they are shuffled."""
    for batch in batches:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist(), strict=True):
            counts[toxic].update(_patterns(text))
        patterns = list(counts[0].keys() | counts[1].keys())
        yield pa.RecordBatch.from_pydict(
            {"pattern": patterns, "clean": [counts[0][p] for p in patterns], "toxic": [counts[1][p] for p in patterns]},
            schema=pa.schema([("pattern", pa.string()), ("clean", pa.int64()), ("toxic", pa.int64())]),
        )


def learn_lexicon(labelled: DataFrame, max_labelled: int = MAX_LABELLED) -> Lexicon:
    """Learn insult patterns from rows of ``text`` and ``toxic`` (0 or 1).

    At most ``max_labelled`` rows are used, picked by a hash of their text; copies count once and rows
    with a null are left out. Without toxic rows the lexicon is empty.
    """
    sample = (
        labelled.where("text is not null and toxic in (0, 1)")
        .select("text", F.col("toxic").cast("int").alias("toxic"), F.xxhash64("text").alias("key"))
    )
    keys = sample.groupBy("key").agg(F.max("toxic").alias("toxic")).orderBy("key").limit(max_labelled)
    sample = sample.drop("toxic").join(F.broadcast(keys), "key").dropDuplicates(["key"]).select("text", "toxic").persist()
    try:
        totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if not totals.get(1):
            return Lexicon({})
        share = totals[1] / sum(totals.values())
        by_chance = math.log(MAX_CHANCE) / math.log(min(share, 0.5))
        needed = math.ceil(max(2, by_chance, MIN_SHARE * totals[1]))
        found = (
            sample.mapInArrow(_count_patterns, "pattern string, clean long, toxic long")
            .groupBy("pattern").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
            .where((F.col("toxic") >= needed) & (F.col("toxic") >= 9 * F.col("clean")))
            .orderBy(F.expr("9 * clean - toxic"), F.length("pattern").desc(), "pattern").limit(MAX_PATTERNS).collect()
        )
        precision = {r["pattern"]: (r["toxic"] + 0.5) / (r["toxic"] + r["clean"] + 1) for r in found}
        holders: dict[str, list[int]] = {p: [] for p in precision}
        toxic_texts = (r["text"] for r in sample.where("toxic = 1").toLocalIterator())
        for i, text in enumerate(toxic_texts):
            for pattern in _patterns(text) & precision.keys():
                holders[pattern].append(i)
        hits: Counter = Counter()
        kept: dict[str, float] = {}
        for pattern, texts in holders.items():
            stem = pattern.rstrip(WORD_END)
            if any(stem.startswith(k) or k.startswith(stem) for k in (x.rstrip(WORD_END) for x in kept)):
                continue
            if sum(hits[i] < ENOUGH_PATTERNS for i in texts) >= needed:
                kept[pattern] = precision[pattern]
                hits.update(texts)
        return Lexicon(kept, _fit_factors(sample, Lexicon(kept)))
    finally:
        sample.unpersist()


def _fit_factors(labelled: DataFrame, lexicon: Lexicon) -> dict[int, float]:
    """Toxic texts among those whose only toxic word stands in a context, as a share of what the word's weight predicts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _ClassTable(lexicon)
        for batch in batches:
            toxic = batch["toxic"].to_pylist()
            rows = []
            for at, part in text_slices(batch["text"]):
                words: dict[int, list[tuple[float, set[int]]]] = {}
                for (doc, _), classes in _clauses(part, table).items():
                    words.setdefault(at + doc, []).extend(_toxic_words(classes))
                rows += [(*w[0][1], w[0][0], toxic[doc]) for doc, w in words.items() if len(w) == 1 and len(w[0][1]) == 1]
            yield pa.RecordBatch.from_pydict({
                "context": pa.array([x[0] for x in rows], pa.int64()), "expected": pa.array([x[1] for x in rows], pa.float64()),
                "toxic": pa.array([x[2] for x in rows], pa.int64()),
            })

    sums = labelled.mapInArrow(count, "context long, expected double, toxic long").groupBy("context").agg(
        F.sum("expected").alias("expected"), F.sum("toxic").alias("toxic")
    )
    fitted = {
        r["context"]: min(1.0, (r["toxic"] + FACTOR_TEXTS * CONTEXT_FACTORS[r["context"]]) / (r["expected"] + FACTOR_TEXTS))
        for r in sums.collect()
    }
    return CONTEXT_FACTORS | fitted


class _ClassTable:
    """Finds the class and weight of many words at once, by the hash of the word or of its first bytes."""

    def __init__(self, lexicon: Lexicon):
        self.factors = lexicon.factors
        by_size: dict[int, dict[str, tuple[int, float]]] = {0: {}}
        for kind, words in CLASS_WORDS.items():
            by_size[0] |= {w: (kind, THREAT_WEIGHT if kind == THREAT else 0.0) for w in words.split()}
        by_size[0] |= {w: (INSULT, KNOWN_WEIGHT) for w in KNOWN_INSULTS.split()}
        for pattern, weight in lexicon.insults.items():
            stem = pattern.rstrip(WORD_END)
            by_size.setdefault(0 if pattern.endswith(WORD_END) else len(stem.encode()), {})[stem] = (INSULT, weight)
        self.tables = []
        for size, words in by_size.items():
            if words:
                keys = hash_words(pa.array([*words], pa.large_string()), TOKEN_BYTES).hashes
                order = np.argsort(keys)
                entries = [*words.values()]
                near = np.zeros(1 << 16, bool)
                near[keys & np.uint64(0xFFFF)] = True
                self.tables.append((size, keys[order], near, [entries[i] for i in order]))

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, float]]:
        """Text, clause, class and weight of every word of the grammar, in reading order."""
        words = hash_words(texts)
        found: dict[int, tuple[int, float]] = {}
        for size, keys, near, entries in self.tables:
            if size:
                at = np.flatnonzero(words.ends - words.starts >= size)
                hashes = words.prefix_hashes(at, size)
            else:
                at, hashes = np.arange(len(words.hashes)), words.hashes
            maybe = np.flatnonzero(near[hashes & np.uint64(0xFFFF)])
            place = np.minimum(np.searchsorted(keys, hashes[maybe]), len(keys) - 1)
            sure = keys[place] == hashes[maybe]
            for word, entry in zip(at[maybe[sure]].tolist(), place[sure].tolist(), strict=True):
                found[word] = max(found.get(word, (9, 0.0)), entries[entry], key=lambda x: (x[1], -x[0]))
        order = np.array(sorted(found), np.int64)
        ends = _CLAUSE_ENDS[words.data]
        ends[:-1] &= words.data[1:] != ord('"')  # what follows a quote may say who spoke
        clauses = np.cumsum(ends)[words.starts[order]] if len(order) else order
        docs = np.searchsorted(words.offsets, order, side="right") - 1
        for word, doc, clause in zip(order.tolist(), docs.tolist(), clauses.tolist(), strict=True):
            yield doc, clause, *found[word]


def _toxic_words(classes: list[tuple[int, float]]) -> Iterator[tuple[float, set[int]]]:
    """Run the clause machine; weight and contexts of every toxic word."""
    kinds = {kind for kind, _ in classes}
    reported = kinds & {REPORT}
    negated: set[int] = set()
    covered = False  # whether the negation already covers a toxic word
    for kind, weight in classes:
        if kind == NEGATION:
            negated, covered = {NEGATION}, False
        elif kind == INSULT or kind == THREAT and TARGET in kinds:
            yield weight, reported | negated
            covered = True
        elif kind == TARGET and covered:
            negated = set()


def _score_clause(classes: list[tuple[int, float]], factors: dict[int, float]) -> float:
    """The probability that the clause is toxic."""
    clean = 1.0
    for weight, contexts in _toxic_words(classes):
        clean *= 1 - weight * min((factors[c] for c in contexts), default=1.0)
    return 1 - clean


def _clauses(texts: pa.Array, table: _ClassTable) -> dict[tuple[int, int], list[tuple[int, float]]]:
    """Classes and weights by text and clause."""
    grouped: dict[tuple[int, int], list[tuple[int, float]]] = {}
    for doc, clause, kind, weight in table.find(texts):
        grouped.setdefault((doc, clause), []).append((kind, weight))
    return grouped


def score_texts(texts: pa.Array, table: _ClassTable) -> tuple[np.ndarray, np.ndarray]:
    """Score and number of toxic clauses of each text."""
    clean, clauses = np.ones(len(texts)), np.zeros(len(texts), np.int64)
    for at, part in text_slices(texts):
        for (doc, _), classes in _clauses(part, table).items():
            if (toxic := _score_clause(classes, table.factors)) > 0:
                clean[at + doc] *= 1 - toxic
                clauses[at + doc] += 1
    return 1 - clean, clauses


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_clauses`` to every row of ``docs``."""

    def prepare():
        table = _ClassTable(lexicon)
        return lambda texts: [pa.array(x) for x in score_texts(texts, table)]

    return add_text_results(docs, "score double, toxic_clauses long", prepare, text)


def labelled_texts(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Rows of ``docs`` with their label ``toxic``, at most ``max_labelled``.

    They are picked by their ids before any text is read, so no other text is moved.
    """
    picked = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a lexicon learned from four fifths of the labels.

    ``held_out`` marks documents whose labels were not used; they measure the accuracy.
    """
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out("doc_id"))
    lexicon = learn_lexicon(labelled_texts(docs, labels))
    return score_toxicity(docs, lexicon).select(
        "doc_id",
        held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "toxic_clauses",
    )


def held_out(doc_id: str) -> F.Column:
    """Whether a document belongs to the fifth that is kept for measuring."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0
