"""Tag graph, frequent sets, misspelt tags and change points against brute force. All questions are made up."""

import itertools
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tagtide.operators import tag_sets
from tagtide.operators.change_points import best_cuts, tag_change_points
from tagtide.operators.posts import answer_delay_quantiles, tag_user_cohorts
from tagtide.operators.tag_graph import tag_communities, tag_importance
from tagtide.operators.tag_sets import frequent_tag_sets, misspelt_tags


def _questions(spark, tag_lists):
    return spark.createDataFrame([(tags,) for tags in tag_lists], "tags array<string>")


@pytest.fixture(scope="module")
def tag_lists():
    pick = random.Random(4)
    groups = [[f"{g}{i}" for i in range(6)] for g in "abc"]
    lists = [pick.sample(pick.choice(groups), 3) for _ in range(150)]
    return lists + [[pick.choice(pick.choice(groups)) for _ in range(2)] for _ in range(40)] + [["alone"], ["alone", "alone"], ["single"], []]


def _graph(tag_lists):
    edges = Counter(pair for tags in tag_lists for pair in itertools.permutations(sorted(set(tags)), 2))
    graph = defaultdict(dict)
    for (a, b), n in edges.items():
        graph[a][b] = n
    return graph


def test_importance_solves_its_equations(spark, tag_lists):
    graph, tags = _graph(tag_lists), sorted({t for tags in tag_lists for t in tags})
    passed = np.full((len(tags), len(tags)), 1 / len(tags))
    for s, tag in enumerate(tags):
        if tag in graph:
            passed[:, s] = [graph[tag].get(t, 0) / sum(graph[tag].values()) for t in tags]
    exact = np.linalg.solve(np.eye(len(tags)) - 0.85 * passed, np.full(len(tags), 0.15 / len(tags)))
    got = {r.tag: r.importance for r in tag_importance(_questions(spark, tag_lists)).collect()}
    assert sorted(got) == tags and abs(sum(got.values()) - 1) < 1e-6
    assert max(abs(got[t] - e) / e for t, e in zip(tags, exact)) < 1e-3


def test_communities_find_the_planted_groups(spark, tag_lists):
    rows = tag_communities(_questions(spark, tag_lists)).collect()
    assert {r.tag: (r.community, r.n_tags) for r in rows} == {f"{g}{i}": (f"{g}0", 6) for g in "abc" for i in range(6)}


def test_frequent_sets_equal_counting_all_subsets(spark, tag_lists):
    lists = tag_lists + [["x", "y", "z", "w", "x"]] * 3
    counts = Counter(s for tags in lists for k in range(1, 5) for s in itertools.combinations(sorted(set(tags)), k))
    want = {}
    for items, n in counts.items():
        for tag in items if len(items) >= 3 and n >= 3 else ():
            others = tuple(t for t in items if t != tag)
            want[others, tag] = (n, counts[others], counts[tag,], n / counts[others], n / counts[others] * len(lists) / counts[tag,])
    got = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in frequent_tag_sets(_questions(spark, lists), 3).collect()}
    assert got.keys() == want.keys() and all(got[k] == pytest.approx(want[k]) for k in want)


def test_tasks_that_mine_tag_sets_grow_in_number(spark, monkeypatch):
    tasks = []

    class Miner(tag_sets.FPGrowth):
        def fit(self, baskets):
            tasks.append((baskets.rdd.getNumPartitions(), self.getNumPartitions()))
            return super().fit(baskets)

    monkeypatch.setattr(tag_sets, "FPGrowth", Miner)
    monkeypatch.setattr(tag_sets, "TASK_QUESTIONS", 10, raising=False)
    assert frequent_tag_sets(_questions(spark, [["a", "b", "c"]] * 95).coalesce(1), 3).count() == 3
    assert tasks == [(10, 10)]


def test_nothing_comes_of_no_questions(spark):
    for operator in (tag_importance, tag_communities, frequent_tag_sets):
        for lists in ([], [["a"]], [[]]):
            assert operator(_questions(spark, lists)).count() == (lists == [["a"]] and operator is tag_importance)


def test_misspelt_tags(spark):
    known = ["python", "c", "héllo", "c++"]
    rare = ["pyhton", "pythn", "pythonn", "pithon", "ptyhno", "pythno2", "d", "", "hello", "c+", "cc", "c+-", "nohtyp"]
    events = spark.createDataFrame([(t,) for t in known for _ in range(5)] + [(t,) for t in rare], "tag string")
    got = {(r.tag, r.suggestion) for r in misspelt_tags(events, spark.createDataFrame([(t,) for t in known], "tag string"), 5).collect()}
    assert got == {
        *((t, "python") for t in ("pyhton", "pythn", "pythonn", "pithon")), ("d", "c"), ("", "c"), ("hello", "héllo"),
        ("c+", "c"), ("c+", "c++"), ("cc", "c"), ("c+-", "c++"),
    }


def _best_division(series):
    n, step = len(series), np.mean(np.diff(series) ** 2) * np.log(len(series))
    options = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            runs = np.split(series, cuts)
            options.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + step * k, 12), k, cuts))
    return [*min(options)[2]]


def test_cuts_equal_trying_all_divisions():
    draw = np.random.default_rng(3)
    for n in range(2, 10):
        for _ in range(15):
            series = np.repeat(draw.integers(0, 4, n), draw.integers(1, 4, n))[:n] / 4 + draw.normal(size=n) * draw.choice([0, 0.05])
            assert best_cuts(series) == _best_division(series)
    assert best_cuts(np.array([0.3] * 50)) == best_cuts(np.array([1.0])) == []


def test_change_points_of_a_tag(spark):
    def line(month, tag):
        return f'<row Id="1" PostTypeId="1" CreationDate="{month}-05" Tags="{tag}" />'

    months = [f"20{y}-{m:02d}" for y in (19, 20) for m in range(1, 13)]
    values = [line(m, tag) for i, m in enumerate(months) for tag in ("|a|b|" if i >= 9 else "|b|", "|b|", "|unknown|")]
    values += [line("2019-01", "|a|"), line("2007-12", "|a|"), line("2020-13", "|a|"), "<posts>"]
    lines = spark.createDataFrame([*enumerate(values)], "line_no long, value string")
    rows = tag_change_points(lines, spark.createDataFrame([("a",), ("b",)], "tag string")).where("tag = 'a'").collect()
    assert [r.month for r in rows] == ["2019-02", "2019-10"]
    assert [(round(r.level_before, 9), round(r.level_after, 9)) for r in rows] == [(round(1 / 3, 9), 0), (0, round(1 / 3, 9))]


def test_quantiles_stay_within_their_rank_error(spark, monkeypatch):
    monkeypatch.setattr("tagtide.operators.posts.RANK_ERROR", 0.005)
    delays = random.Random(1).sample(range(50_000), 20_000)
    values = ['<row Id="q" PostTypeId="1" CreationDate="2020-01-01T00:00:00.000" Tags="|a|a|" />']
    values += [f'<row PostTypeId="2" ParentId="q" CreationDate="2020-01-01T00:00:{d // 1000:02d}.{d % 1000:03d}" />' for d in delays]
    row = answer_delay_quantiles(spark.createDataFrame([*enumerate(values)], "line_no long, value string").repartition(6)).first()
    ranks = {d: i for i, d in enumerate(sorted(delays), 1)}
    assert row.n_answers == 20_000 and abs(ranks[row.median_ms] - 10_000) <= 200 and abs(ranks[row.p95_ms] - 19_000) <= 200


def test_users_who_return(spark):
    asked = [("u", 2010), ("u", 2010), ("u", 2013), ("v", 2010), ("w", 2013), ("", 2010)]
    values = [f'<row Id="{i}" PostTypeId="1" CreationDate="{y}" OwnerUserId="{u}" Tags="|a|" />' for i, (u, y) in enumerate(asked)]
    rows = tag_user_cohorts(spark.createDataFrame([*enumerate(values)], "line_no long, value string")).collect()
    assert sorted(map(tuple, rows)) == [("a", 2010, 2010, 2, 2, 1.0), ("a", 2010, 2013, 1, 2, 0.5), ("a", 2013, 2013, 1, 1, 1.0)]
