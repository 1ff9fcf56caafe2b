"""The stages of the corpus pipeline on small made-up documents."""

import random

import pytest

import corpus_pipeline
from tagtide.llm.source_mixing import text_topic

WORDS = [a + b for a in "ka lo mi ne pu ra so ti".split() for b in "bel dor fan gur hil jem".split()]


def prose(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(n))


TEXTS = {1: None, 2: None, 3: "", 4: "", 5: "!?", 6: "!?", 7: prose(7), 8: prose(7), 9: prose(9) + " you idiot", 10: prose(10) + " write to a@b.com", 11: prose(99, 40)}


@pytest.fixture(scope="module")
def docs(spark):
    # columns named like what the operators add
    rows = [(i, t, "en", "web", len(t or ""), 0.25, "mine") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, score double, personal_data string")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(9, 1, 1), (7, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, prose(99, 40))], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


@pytest.mark.parametrize("stage, dropped", [("toxicity", {9}), ("near_duplicates", {8}), ("benchmark_leaks", {11}), ("personal_data", set())])
def test_stages_drop_only_what_they_are_for(spark, docs, tables, stage, dropped):
    result = dict(corpus_pipeline.STAGES)[stage](spark, docs, tables)
    assert result.columns == docs.columns
    rows = {r.doc_id: r for r in result.collect()}
    assert set(TEXTS) - set(rows) == dropped
    assert all((r.score, r.personal_data) == (0.25, "mine") for r in rows.values())
    changed = {i for i, r in rows.items() if r.text != TEXTS[i]}
    assert changed == ({10} if stage == "personal_data" else set())


def test_mixing_returns_documents_of_its_input(spark, docs, tables):
    mixed = {r.doc_id: r.text for r in corpus_pipeline.mix(spark, docs, tables).collect()}
    assert mixed.items() <= TEXTS.items()


def test_masking_keeps_topics(spark, docs, tables):
    before, after = (
        {r.doc_id: r.topic for r in d.select("doc_id", text_topic().alias("topic")).collect()}
        for d in (docs, corpus_pipeline.mask_private(spark, docs, tables))
    )
    assert before == after and before[10] == "contact"
