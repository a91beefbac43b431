"""Operators that compare rows, against brute force on rows made up for the tests."""

from __future__ import annotations

import pickle
import random

import numpy as np

from pricedocs.llm import jaccard, line_dedup, vectors
from pricedocs.llm.components import connected_components


def _groups(links, nodes):
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_components_of_chains_stars_and_nothing(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 120)] + [(7, 7), (None, 3)]
    frame = spark.createDataFrame(links, "a long, b long")
    found = {r.node: r.component for r in connected_components(frame, "a", "b").collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 120)}
    assert connected_components(frame.limit(0), "a", "b").count() == 0


def _similar_texts(texts, size, percent):
    sets = {i: set(jaccard.shingles(t, size).tolist()) for i, t in enumerate(texts)}
    return _groups([(i, j) for i in sets for j in sets if i < j and sets[i]
                    and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])], sets)


def test_jaccard_groups_equal_brute_force(spark):
    choice = random.Random(4)
    words = [f"w{i}" for i in range(500)]
    texts = [None, "", "one", "One", "a b c"]
    for size in (6, 30, 120, 400):
        for _ in range(4):
            base = choice.choices(words, k=size)
            texts.append(" ".join(base))
            for edits in range(6):
                copy = list(base)
                for _ in range(edits * size // 60):
                    copy[choice.randrange(size)] = "new"
                texts.append(" ".join(copy))
        texts.append(" ".join(base + choice.choices(words, k=size // 5)))

    want = _similar_texts(texts, 4, 85)
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS set_id")
    sizes, groups = jaccard.similar_sets(spark, rows)
    found = sizes.join(groups, "set_id", "left").collect()
    assert {r.doc_id: r.doc_id if r.set_id is None else r.component_id for r in found} == want
    again = rows.unionByName(rows.filter("doc_id = 5"))
    kept = jaccard.one_of_each_group(spark, again, "")
    left = set(_similar_texts(texts, 5, 80).values())
    assert len(left) < len(set(want.values()))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(left)
    assert kept.columns == rows.columns


def test_large_families_of_near_copies_keep_their_links(spark):
    choice = random.Random(8)
    base = [f"w{choice.randrange(3000)}" for _ in range(200)]
    shared = [f"s{i}" for i in range(60)]
    texts = []
    for _ in range(240):
        copy = list(base)
        for _ in range(choice.choice((1, 3, 5, 8, 12, 20))):
            copy[choice.randrange(200)] = f"n{choice.randrange(10**6)}"
        texts.append(" ".join(copy))
    for _ in range(60):
        texts.append(" ".join([f"w{choice.randrange(3000)}" for _ in range(100)] + shared))
    long = [f"w{choice.randrange(3000)}" for _ in range(60_000)]
    texts += [" ".join(long), " ".join(long[:55_000]), " ".join(long[:30_000]), texts[0], texts[0]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes, groups = jaccard.similar_sets(spark, rows)
    found = {r.doc_id: r.component_id for r in sizes.join(groups, "set_id").collect()}
    assert found == _similar_texts(texts, 4, 85)
    assert 20 < len(set(found.values())) < 300


def test_no_documents_have_no_groups(spark):
    none = spark.createDataFrame([], "doc_id long, text string, set_id int")
    assert [frame.count() for frame in jaccard.similar_sets(spark, none)] == [0, 0]
    assert jaccard.one_of_each_group(spark, none, "").columns == none.columns


def test_vector_groups_equal_exact_search(spark):
    random_numbers = np.random.default_rng(8)
    centres = random_numbers.normal(size=(60, 16))
    found = np.concatenate([c + random_numbers.normal(size=(n, 16)) * 0.05 for n, c in enumerate(centres, 1)])
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(found.astype(np.float32))]
    unit = np.array([v for _, v in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None, 1.0]), (9005, rows[0][1])]
    got = {r.vec_id: r for r in vectors.similar_vectors(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")).collect()}
    assert len(got) == len(rows) + 5
    links = sum(got[i].n_links for i, _ in rows[1:])
    assert 0.98 * (near[1:].sum() - len(rows) + 1) <= links <= near[1:].sum() - len(rows) + 1
    assert all(got[i].n_links == 0 and got[i].kept for i in (9001, 9002, 9003, 9004))
    assert got[9005].component_id == 0 and got[9005].n_links >= 1


def test_pairs_of_shards_are_not_shuffled(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SHARD_VECTORS", 40)
    points = np.random.default_rng(6).normal(size=(200, 16))
    frame = spark.createDataFrame([(i, 1, p.tolist()) for i, p in enumerate(points)],
                                  "node long, copies long, vector array<double>")
    plan = vectors.vector_links(frame)._jdf.queryExecution().executedPlan().toString()
    product = plan.index("CartesianProduct")
    assert "Exchange" not in plan[:product] and "Exchange" in plan[product:]
    graph = vectors.SmallWorldGraph(points, 0.9)
    assert len(pickle.dumps(graph)) < 2 * points.nbytes
    assert np.array_equal(pickle.loads(pickle.dumps(graph)).exact, graph.exact)


def test_the_beam_grows_until_rare_links_are_found():
    class OnlyItself(vectors.SmallWorldGraph):
        def similar(self, query, beam=None):
            return [int(np.argmax(self.exact @ query))]

    unit = np.eye(200)
    unit[1] = unit[0] + 0.01 * unit[1]
    graph = OnlyItself(unit.astype(np.float32), 0.9)
    assert graph._audited_beam(np.random.default_rng(1)) >= len(unit)


def test_boilerplate_goes_and_copies_stay(spark):
    rows = [(i, f"Header\nOwn line {i}\n\nfooter ", "site") for i in range(20)]
    rows += [(100 + i, f"Header\nOther {i}", "rare" if i else None) for i in range(3)]
    rows += [(200, "Header", "site"), (201, None, "site"), (202, "", "site")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").selectExpr("*", "1 AS host", "2 AS lines")
    found = line_dedup.without_boilerplate(spark, docs)
    assert found.columns == docs.columns
    texts = {r.doc_id: r.text for r in found.collect()}
    assert texts[3] == "Own line 3\n" and texts[101] == "Header\nOther 1"
    assert texts[200] == "Header" and texts[201] is None and texts[202] == ""
    assert line_dedup.without_boilerplate(spark, docs.limit(0)).count() == 0


def test_boilerplate_of_few_pages_goes(spark):
    rows = [(i, f"Own line {i}" + "\nNotice" * (i % 50 == 0) + "\nOnce quoted" * (i in (7, 8)), "large")
            for i in range(400)]
    rows += [(1000 + i, f"Header\nPage {i}", "small") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    texts = {r.doc_id: r.text for r in line_dedup.without_boilerplate(spark, docs).collect()}
    assert texts[50] == "Own line 50" and texts[7] == "Own line 7\nOnce quoted"
    assert [texts[1000 + i] for i in range(3)] == ["Page 0", "Page 1", "Page 2"]
