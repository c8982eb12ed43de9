"""Centroid clustering and vector codes against plain loops over all centres."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from tableforge.llm.centroids import Simplex, centroid_clusters, embedding_clusters, nearest
from tableforge.llm.vector_codes import compress, compressed_embeddings
from tableforge.sources.retail import read_table


def whole_rows(spark, folder, scale):
    """vec_id -> (components as whole numbers, label) of the complete and finite embeddings."""
    return {r.vec_id: (np.floor(np.array(r.embedding, float) * scale).astype(np.int64), r.label)
            for r in read_table(spark, folder, "embeddings").collect()
            if r.embedding and None not in r.embedding and np.isfinite(r.embedding).all()}


def plain_k_means(points, centres, rounds):
    """(owner, squared distance, centres) by comparing everything with everything."""
    centres = centres.copy()
    for turn in range(rounds + 1):
        squares = np.stack([((points - centre) ** 2).sum(1) for centre in centres], 1)
        owner = squares.argmin(1)
        if turn < rounds:
            for i in set(owner.tolist()):
                own = points[owner == i]
                centres[i] = own.sum(0) // len(own)
    return owner, squares.min(1), centres


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_clusters_match_plain_k_means(spark, sf01, size):
    folder = sf01.replace("sf0.01", size)
    rows = {i: v for i, (v, _) in whole_rows(spark, folder, 256).items()}
    ids, points = list(rows), np.array(list(rows.values()))
    order = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"2:{ids[i]}".encode()).hexdigest())[:40]
    owner, squares, centres = plain_k_means(points, points[order], 5)
    inertia = np.bincount(owner, squares, 40).astype(int)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    want = {(i, int(c), int(d), int(inertia[c]), int(squares.sum()), digests[c]) for i, c, d in zip(ids, owner, squares)}
    assert {tuple(r) for r in embedding_clusters(spark, folder).collect()} == want


def test_apexes_bound_distances_and_keep_ties():
    draw = np.random.default_rng(5)
    points = draw.integers(-50, 50, (500, 12))
    simplex = Simplex(points[:20], 6)
    a, b = simplex.apexes(points[:250]), simplex.apexes(points[250:])
    true = np.linalg.norm(points[:250] - points[250:], axis=1)
    assert (np.linalg.norm(a - b, axis=1) <= true + 1e-6).all()
    assert (np.sqrt(((a[:, :-1] - b[:, :-1]) ** 2).sum(1) + (a[:, -1] + b[:, -1]) ** 2) >= true - 1e-6).all()
    centres = np.repeat(points[:5], 2, axis=0)
    owner, _ = nearest(points, simplex.apexes(points), centres, simplex)
    assert (owner % 2 == 0).all()


def test_clusters_of_odd_vectors(spark):
    nan = float("nan")
    rows = [(1, [1.0, 0.0]), (2, [1.0, 0.0]), (3, [5.0, 5.0]), (4, None), (5, [nan, 0.0]), (6, [1.0, None]), (7, [1.0]), (None, [1.0, 0.0]),
            (3, [5.0, 5.0]), (8, []), (9, [-3.5, 0.25])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<double>, points string")
    found, centres = centroid_clusters(table, 2, 2, count=40)
    assert sorted((r.vec_id, r.distance) for r in found.collect()) == [(1, 0), (2, 0), (3, 0), (3, 0), (9, 0)]
    assert len(centres) == 5
    found, centres = centroid_clusters(table.where("vec_id < 3"), 2, 2)
    assert [r.cluster for r in found.collect()] == [0, 0] and centres.tolist() == [[2, 0], [2, 0]]
    assert centroid_clusters(table.limit(0), 2, 2)[0].collect() == []
    with pytest.raises(Exception, match="exceeds"):
        centroid_clusters(spark.createDataFrame([(1, [1e12])], table.select("vec_id", "embedding").schema), 1, 1)


@pytest.mark.parametrize("size", ["sf0.1", "odd"])
def test_codes_match_plain_k_means(spark, sf01, size):
    folder = sf01.replace("sf0.01", size)
    rows = dict(sorted(whole_rows(spark, folder, 1024).items()))
    points = np.array([v for v, _ in rows.values()])
    parts = [plain_k_means(part, part[:256], 4) for part in np.split(points, 4, axis=1)]
    codes = ["".join(f"{c:02x}" for c in row) for row in zip(*(owner for owner, *_ in parts))]
    errors = sum(squares for _, squares, _ in parts)
    labels = defaultdict(int)
    for (_, label), error in zip(rows.values(), errors):
        labels[label] += int(error)
    digest = hashlib.sha256(",".join(str(x) for *_, book in parts for x in book.ravel()).encode()).hexdigest()
    want = {(i, code, int(error), labels[label], digest) for (i, (_, label)), code, error in zip(rows.items(), codes, errors)}
    assert {tuple(r) for r in compressed_embeddings(spark, folder).collect()} == want


def test_codes_of_clustered_vectors_over_many_rounds(spark):
    draw = np.random.default_rng(8)
    points = draw.integers(-400, 400, (30, 8))[draw.integers(0, 30, 3000)] + draw.integers(-20, 20, (3000, 8))
    table = spark.createDataFrame([(i, v) for i, v in enumerate(points.astype(float).tolist())], "vec_id bigint, embedding array<double>")
    found, books = compress(table, scale=1, parts=2, entries=40, rounds=12)
    want = [plain_k_means(part, part[:40], 12) for part in np.split(points, 2, axis=1)]
    assert (books == np.array([book for *_, book in want])).all()
    got = {r.vec_id: (tuple(r.codes), r.error) for r in found.collect()}
    assert got == {i: ((int(want[0][0][i]), int(want[1][0][i])), int(want[0][1][i] + want[1][1][i])) for i in range(3000)}


def test_codes_of_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], None), (2, [1.0, 0.0], 7), (2, [1.0, 0.0], 7), (3, None, 7), (4, [float("inf"), 0.0], 7), (5, [], 7), (6, [4.0, 4.0], 7)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id bigint, embedding array<float>, label int, near string")
    found, books = compress(table, scale=1, parts=2, carried=("label", "near"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(1, None, "x", [0, 0], 0), (2, 7, "x", [0, 0], 0), (2, 7, "x", [0, 0], 0), (6, 7, "x", [3, 3], 0)], key=str)
    assert books.shape == (2, 4, 1)
    assert compress(table.limit(0))[0].collect() == []
    with pytest.raises(ValueError, match="equal parts"):
        compress(table.where("vec_id = 1"), parts=3)
