"""Vector joins against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tableforge.llm.near_vectors import near_duplicate_embeddings, near_vectors
from tableforge.llm.top_scores import top_embeddings, top_scores
from tableforge.sources.retail import read_table


def links(rows, cosine=0.93):
    """Directly linked pairs among (vec_id, vector, label) rows."""
    usable = [(i, np.array(v, float), g) for i, v, g in rows
              if g is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    found = []
    for label in {g for *_, g in usable}:
        own = [(i, v / np.linalg.norm(v)) for i, v, g in usable if g == label]
        matrix = np.array([v for _, v in own])
        for a, b in zip(*np.nonzero(np.triu(matrix @ matrix.T >= cosine, 1))):
            found.append((own[a][0], own[b][0]))
    return found


def expected(rows):
    pairs, label, count = links(rows), {i: i for i, *_ in rows}, {i: 0 for i, *_ in rows}
    for a, b in pairs:
        count[a] += 1
        count[b] += 1
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            changed |= label[a] != label[b]
            label[a] = label[b] = min(label[a], label[b])
    return {i: (count[i], label[i], label[i] == i) for i in label}


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_near_duplicates_match_brute_force(spark, sf01, size):
    folder = sf01.replace("sf0.01", size)
    rows = [tuple(r) for r in read_table(spark, folder, "embeddings").select("vec_id", "embedding", "label").collect()]
    want = expected(rows)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_duplicate_embeddings(spark, folder).collect()}
    assert got.keys() == want.keys()
    assert sum(got[i] == want[i] for i in want) >= 0.999 * len(want)


def test_near_duplicates_of_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [0.0, 0.0], 1),
            (7, [nan, 1.0], 1), (8, [1.0, None], 1), (9, [1.0, 0.1], 1), (10, [1.0, 0.0], 1), (11, [1.0, 0.0, 0.0], 1), (12, [1.0, None, 0.0], 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id bigint, embedding array<float>, label int, weight int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in near_vectors(table).collect()}
    assert got == {**{i: (0, i, True) for i in (3, 4, 5, 6, 7, 8, 11, 12)}, 1: (3, 1, True), 2: (3, 1, False), 9: (3, 1, False),
                   10: (3, 1, False)}
    assert near_vectors(table.limit(0)).collect() == []


def test_links_across_lists_count_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr("tableforge.llm.near_vectors.ROWS_PER_CELL", 100)
    draw = np.random.default_rng(5)
    spread = 0.9 ** np.arange(32)
    centres = draw.normal(size=(300, 32)) * spread
    points = np.repeat(centres, 5, axis=0) + draw.normal(size=(1500, 32)) * spread * 0.25
    rows = [(i, p.tolist(), i % 2) for i, p in enumerate(points)]
    want = expected(rows)
    assert sum(n for n, *_ in want.values()) > 1000
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int")).collect()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in found}
    assert sum(got[i] == want[i] for i in want) >= 0.99 * len(want)
    # no link counts for one of its ends alone
    pairs = [i for i in want if want[i][0] == 1]
    assert sum(n for n, *_ in got.values()) % 2 == 0 and len(pairs) > 50


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_top_scores_match_brute_force(spark, sf01, size):
    folder = sf01.replace("sf0.01", size)
    rows = {r.vec_id: np.floor(np.array(r.embedding, float) * 256).astype(int)
            for r in read_table(spark, folder, "embeddings").collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}
    ids, matrix = np.array(list(rows)), np.array(list(rows.values()))
    want = set()
    for query in ids[ids % 50 == 0].tolist():
        scored = sorted((-s, i) for s, i in zip((matrix @ rows[query]).tolist(), ids.tolist()) if i != query)[:5]
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    assert {tuple(r) for r in top_embeddings(spark, folder).collect()} == want


def test_top_scores_among_many_groups(spark, monkeypatch):
    monkeypatch.setattr("tableforge.llm.top_scores.ROWS_PER_CELL", 20)
    draw = np.random.default_rng(8)
    matrix = (np.repeat(draw.normal(size=(100, 8)), 30, axis=0) * 200 + draw.normal(size=(3000, 8)) * 20).astype(int)
    table = spark.createDataFrame([(i, row) for i, row in enumerate(matrix.astype(float).tolist())], "vec_id bigint, embedding array<double>")
    want = set()
    for query in range(0, 3000, 50):
        scored = sorted((-s, i) for i, s in enumerate((matrix @ matrix[query]).tolist()) if i != query)[:5]
        want |= {(query, rank, i, -s) for rank, (s, i) in enumerate(scored, 1)}
    assert {tuple(r) for r in top_scores(table, table.vec_id % 50 == 0).collect()} == want


def test_top_scores_ties_and_few_rows(spark):
    rows = [(i, [1.0, 2.0]) for i in range(8)] + [(8, None), (9, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    got = sorted(map(tuple, top_scores(table, table.vec_id % 4 == 0, top=3).collect()))
    assert got == [(0, 1, 1, 5), (0, 2, 2, 5), (0, 3, 3, 5), (4, 1, 0, 5), (4, 2, 1, 5), (4, 3, 2, 5)]
    assert len(top_scores(table.limit(2), table.vec_id == 0).collect()) == 1
    assert top_scores(table.limit(0), table.vec_id == 0).collect() == []
