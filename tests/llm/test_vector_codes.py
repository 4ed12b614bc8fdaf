"""Vector codes against a plain restatement with Python integers."""

import hashlib
import math
from collections import defaultdict

import numpy as np
import pytest

from lakeshape.llm import vector_codes
from lakeshape.sources.tables import read_table


def plain_codes(vectors, parts, entries, rounds, scale):
    """Codes and errors by testing every entry, and the final codebooks."""
    whole = sorted((key, [math.floor(scale * x) for x in v]) for key, v in vectors)
    size = len(whole[0][1]) // parts
    cut = [(key, [v[i * size : (i + 1) * size] for i in range(parts)]) for key, v in whole]
    books = [[list(v[i]) for _, v in cut[:entries]] for i in range(parts)]

    def nearest(part, i):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry)), j) for j, entry in enumerate(books[i]))

    for _ in range(rounds):
        groups = defaultdict(list)
        for _, v in cut:
            for i, part in enumerate(v):
                groups[i, nearest(part, i)[1]].append(part)
        for (i, j), members in groups.items():
            books[i][j] = [sum(column) // len(members) for column in zip(*members)]
    found = [(key, [nearest(part, i) for i, part in enumerate(v)]) for key, v in cut]
    return [(key, [j for _, j in best], sum(e for e, _ in best)) for key, best in found], books


def test_all_embeddings(spark, root):
    rows = read_table(spark, root, "embeddings").collect()
    labels = {r.vec_id: r.label for r in rows}
    good = [(r.vec_id, r.embedding) for r in rows if r.embedding is not None and all(x is not None and math.isfinite(x) for x in r.embedding)]
    expected, books = plain_codes(good, 16, 64, 2, 256)
    digest = hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()
    by_label = defaultdict(int)
    for key, _, error in expected:
        by_label[labels[key]] += error
    found = {tuple(r) for r in vector_codes.embedding_codes(spark, root).collect()}
    assert found == {(key, "".join(f"{j:02x}" for j in codes), error, by_label[labels[key]], digest) for key, codes, error in expected}


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    good = [(5, [0.1, -0.1, 0.3, 1.0]), (5, [0.1, -0.1, 0.3, 1.0]), (2, [-3.0, 2.0, 0.0, 0.0]), (9, [0.1, 0.0, 0.25, 1.0])]
    bad = [(1, None), (3, [0.1, None, 0.0, 0.0]), (4, [nan, 0.0, 0.0, 0.0]), (6, [inf, 0.0, 0.0, 0.0]), (7, [1.0]), (8, [])]
    rows = spark.createDataFrame([(k, v, "x") for k, v in good + bad], "vec_id bigint, embedding array<double>, part string")
    coded, books = vector_codes.compress_vectors(rows, parts=2, entries=3, scale=10)
    expected, plain = plain_codes(good, 2, 3, 2, 10)
    assert sorted((r.vec_id, r.codes, r.error) for r in coded.collect()) == sorted(expected)
    assert books.tolist() == plain and coded.columns == ["vec_id", "part", "codes", "error"]
    restored = {r.vec_id: r.embedding for r in vector_codes.restore_vectors(coded, books, 10).collect()}
    assert restored[2] == [-3.0, 2.0, 0.0, 0.0]


def test_huge_components_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, [1e300, 0.0]), (2, [-1e300, 0.0]), (None, [0.5, 0.0])], "vec_id bigint, embedding array<double>")
    coded, _ = vector_codes.compress_vectors(rows, parts=1, entries=1, rounds=0)
    errors = {r.vec_id: r.error for r in coded.collect()}
    assert errors[1] == 0 and errors[2] > errors[None] > 0
    coded, books = vector_codes.compress_vectors(rows.limit(0))
    assert coded.collect() == [] and books.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(rows)


def test_tables_of_differences_give_the_distances():
    draw = np.random.default_rng(2)
    rows, books = draw.integers(-9, 9, (500, 6)), draw.integers(-9, 9, (3, 7, 2))
    codes, errors = vector_codes.nearest_entries(rows, books)
    distances = ((rows.reshape(-1, 3, 1, 2) - books) ** 2).sum(axis=3)
    assert (codes == distances.argmin(axis=2)).all() and (errors == distances.min(axis=2)).all()
