"""Vector search and linking against brute force."""

import numpy as np
import pytest

from sensorflow.llm import topk, vector_links

SCHEMA = "id long, embedding array<float>"


@pytest.fixture(scope="module")
def embeddings():
    """Random vectors, close and exact copies of some, and odd ones."""
    rng = np.random.default_rng(5)
    base = rng.normal(size=(150, 12)).astype(np.float32)
    near = base[:40] + rng.normal(size=(40, 12)).astype(np.float32) * np.linspace(0.02, 0.5, 40, dtype=np.float32)[:, None]
    vectors = [x.tolist() for x in np.concatenate([base, near, base[:1].repeat(30, axis=0), 3 * base[5:6]])]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [1.0, 2.0]]
    return list(enumerate(vectors + odd))


def usable(vector):
    return bool(vector) and all(x is not None and np.isfinite(x) for x in vector)


def test_links_equal_all_pairs(spark, embeddings):
    found = {r["id"]: r for r in vector_links.linked_vectors(spark.createDataFrame(embeddings, SCHEMA), 0.95).collect()}
    assert len(found) == len(embeddings)
    unit = {i: np.array(v, np.float32).astype(float) for i, v in embeddings if usable(v) and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in unit.items()}
    linked = {i: {j for j in unit if i != j and len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.95} for i in unit}
    for i, _ in embeddings:
        reached, todo = {i}, [i]
        while todo:
            new = linked.get(todo.pop(), set()) - reached
            reached |= new
            todo += new
        assert (found[i]["n_links"], found[i]["component_id"]) == (len(linked.get(i, ())), min(reached))


def test_chunks_of_vectors_give_the_same_links(spark, embeddings, monkeypatch):
    table = spark.createDataFrame(embeddings, SCHEMA)
    whole = sorted(vector_links.linked_vectors(table).collect())
    monkeypatch.setattr(vector_links, "CHUNK", 60)
    assert sorted(vector_links.linked_vectors(table).collect()) == whole


@pytest.mark.parametrize("shard", [1000, 50])
def test_top_k_equals_all_scores(spark, embeddings, monkeypatch, shard):
    monkeypatch.setattr(topk, "SHARD", shard)
    monkeypatch.setattr(topk, "QUERIES", 20)
    vectors = spark.createDataFrame(embeddings, SCHEMA).select("id", topk.scaled("embedding").alias("vector"))
    found = {}
    for r in topk.top_k(vectors, vectors.where("id % 5 = 0"), k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["id"], r["score"]))
    whole = {i: np.floor(np.array(v, np.float32).astype(float) * 256).astype(int) for i, v in embeddings if usable(v)}
    expected = {}
    for q in whole:
        if q % 5 == 0:
            scores = [(-int(whole[q] @ v), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            if scores:
                expected[q] = [(i, -s) for s, i in sorted(scores)[:5]]
    assert found == expected


def test_tree_search_prunes_without_loss(monkeypatch):
    monkeypatch.setattr(topk, "LEAF", 8)
    rng = np.random.default_rng(1)
    vectors, ids = rng.integers(-20, 20, (500, 3)), np.arange(500)
    tree = topk.build(vectors)
    for q in range(0, 500, 25):
        expected = sorted((-int(vectors[i] @ vectors[q]), i) for i in range(500) if i != q)[:5]
        assert topk.search(tree, vectors, ids, vectors[q], q, 5, None) == [(-s, i) for s, i in expected]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    vectors = none.select("id", topk.scaled("embedding").alias("vector"))
    assert vector_links.linked_vectors(none).count() == 0
    assert topk.top_k(vectors, vectors).count() == 0
