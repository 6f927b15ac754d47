"""Global ranks, hard negatives and outliers against brute force on small made-up tables."""

import random

import numpy as np
import pytest

from lakeload.llm.hard_negatives import CoverTree, hard_negatives
from lakeload.llm.outliers import judge_documents
from lakeload.llm.radix_sort import with_positions
from lakeload.llm.resampling import resampled
from tests.llm.helpers import documents, prose


@pytest.mark.parametrize("spread", [3, 1 << 20, 1 << 62])
def test_positions_follow_the_keys(spark, spread):
    rng = random.Random(spread)
    rows = [(rng.randint(-2 * spread, 2 * spread - 1), rng.randint(-2, 2)) for _ in range(500)]
    found = with_positions(spark.createDataFrame(rows, "a bigint, b bigint").repartition(5), [("b", True), ("a", False)]).collect()
    found.sort(key=lambda r: r["position"])
    assert [r["position"] for r in found] == list(range(500))
    assert [(r["a"], r["b"]) for r in found] == sorted(rows, key=lambda r: (-r[1], r[0]))


def test_equal_keys_still_get_places_of_their_own(spark):
    rows = spark.createDataFrame([(7,)] * 20, "a bigint")
    assert sorted(r["position"] for r in with_positions(rows, [("a", False)]).collect()) == list(range(20))
    assert with_positions(rows.limit(0), [("a", False)]).count() == 0


def test_resampled_documents_keep_their_columns(spark):
    docs = documents(spark, [(i, prose(i, 30)) for i in range(40)] + [(None, prose(1, 30)), (50, None)])
    drawn = resampled(docs, docs.where("doc_id < 5"), percent=10)
    assert drawn.columns == docs.columns and drawn.count() == 4


def test_tree_finds_the_best_in_each_window():
    rng = np.random.default_rng(1)
    rows = np.floor(rng.normal(size=(3000, 8)) * 40 * rng.choice([1, 5], (3000, 1)))
    rows[500:900] = rows[0]
    queries, ids = np.vstack([rows[:30], np.zeros((1, 8))]), rng.permutation(3000)
    high = np.array([(rows @ q).max() * 0.8 for q in queries])
    low = high * 0.5
    scores, found = CoverTree(rows).search(queries, low, high, ids, lambda q, r: np.ones((len(q), len(r)), bool), 6)
    for q, query in enumerate(queries):
        inner = rows @ query
        best = sorted((-s, i) for s, i in zip(inner, ids) if low[q] <= s <= high[q])[:6]
        assert [(-s, i) for s, i in zip(scores[q], found[q]) if s > -np.inf] == best


def test_hard_negatives_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(6, 12))
    rows = [(i, (centres[i % 6] + rng.normal(size=12) * 0.4).tolist(), int(rng.integers(4))) for i in range(400)]
    odd = [(400, None, 1), (410, [0.1] * 12, None), (420, [float("nan")] * 12, 1), (430, [None] * 12, 1), (440, [1.0, 2.0], 1), (450, [], 1), (None, [0.1] * 12, 1)]
    vectors = spark.createDataFrame([(*r, 1) for r in rows + odd + rows[:50]], "vec_id bigint, embedding array<float>, label int, block int").repartition(3)
    labels = np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float))
    expected = []
    for anchor in range(0, 400, 10):
        inner = whole @ whole[anchor]
        order = np.lexsort((np.arange(400), -inner))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            fits = [i for i in order if labels[i] != labels[anchor] and 80 * inner[positive] <= 100 * inner[i] <= 100 * inner[positive]][:5]
            expected += [(anchor, int(positive), n, int(i), int(inner[positive]), int(inner[i])) for n, i in enumerate(fits, 1)]
    assert sorted(map(tuple, hard_negatives(vectors, one_in=10).collect())) == sorted(expected)
    assert hard_negatives(vectors.limit(0)).count() == 0


def test_junk_is_rejected_in_its_own_group(spark):
    schema = "doc_id bigint, text string, lang string, source string, group string, distance int"
    clean = [(i, prose(i, 60 + i), "en", None, "g", 1) for i in range(150)]
    # Corrupted on purpose: symbols after every word.
    junk = [(i, prose(i, 100).replace(" ", "### "), "en", None, "g", 1) for i in range(200, 220)]
    few = [(300, prose(300, 400), "de", "rare", "g", 1), (301, None, None, None, "g", 1)]
    rows = {r["doc_id"]: r for r in judge_documents(spark.createDataFrame(clean + junk + few, schema)).collect()}
    assert {i for i, r in rows.items() if not r["kept"]} == {*range(200, 220), 301}
    assert not rows[200]["base_failed"] and rows[301]["base_failed"] and rows[301]["distance"] is None
