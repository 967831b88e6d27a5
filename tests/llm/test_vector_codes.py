"""Vector codes against the same computation with all distances."""

import hashlib
import math

import numpy as np
import pytest

from tenderlake.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error long"


def plain(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebooks computed with every distance."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])), key=lambda r: r[0])
    data = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in rows], np.int64).reshape(len(rows), parts, -1)
    books = data[:entries].copy()
    apart = lambda p: ((data[:, p, None] - books[None, :, p]) ** 2).sum(2)
    for _ in range(rounds):
        for p in range(parts):
            near = apart(p).argmin(1)
            for e in set(near.tolist()):
                members = data[near == e, p]
                books[e, p] = members.sum(0) // len(members)
    near = np.stack([apart(p).argmin(1) for p in range(parts)], 1)
    errors = sum(apart(p).min(1) for p in range(parts)).tolist()
    by_label = {}
    for row, error in zip(rows, errors):
        by_label[row[2]] = by_label.get(row[2], 0) + error
    digest = hashlib.sha256(",".join(str(x) for x in books.transpose(1, 0, 2).ravel()).encode()).hexdigest()
    return {r[0]: ("".join(f"{x:02x}" for x in code), error, by_label[r[2]], digest) for r, code, error in zip(rows, near, errors)}


def made(n, spread, seed=0, size=16):
    """Made-up vectors around a few centres, some repeated, with odd rows in between."""
    chance = np.random.default_rng(seed)
    centres = chance.normal(size=(7, size))
    rows = [(k * 3, (centres[k % 7] + spread * chance.normal(size=size)).astype(np.float32).tolist(), None if k % 5 == 0 else k % 3) for k in range(n)]
    rows += [(1_000_000 + k, rows[k % n][1], 1) for k in range(40)]
    broken = [None, [None] * size, [float("nan")] * size, [math.inf] + [0.0] * (size - 1)]
    return rows + [(2_000_000 + k, vector, 0) for k, vector in enumerate(broken)] + [(1, broken[2], 0)]


@pytest.mark.parametrize(("n", "spread"), [(900, 0.3), (900, 0.0), (900, 3000.0), (20, 1.0)])
def test_codes_equal_those_of_all_distances(spark, n, spread):
    rows = made(n, spread)
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(5)
    found = vector_codes.encode(table).collect()
    assert {r["vec_id"]: (r["code"], r["error"], r["label_error"], r["codebooks_sha256"]) for r in found} == plain(rows)
    assert len(found) == n + 40


def test_most_distances_are_never_computed(monkeypatch):
    chance = np.random.default_rng(1)
    centres = chance.integers(-3000, 3000, (256, 16))
    rows = centres[chance.integers(0, 256, 2000)] + chance.integers(-200, 200, (2000, 16))
    book = vector_codes.Codebook(centres, vector_codes.spread_out(centres, vector_codes.PIVOTS))
    near = vector_codes.to_pivots(rows, book.pivots)
    counted, whole = [], vector_codes.distances
    monkeypatch.setattr(vector_codes, "distances", lambda a, b: counted.append(len(a)) or whole(a, b))
    found, _ = book.nearest(rows, near)
    assert (found == ((rows[:, None] - centres[None]) ** 2).sum(2).argmin(1)).all()
    assert sum(counted) < 0.2 * rows.shape[0] * 256


def test_tables_without_usable_vectors(spark):
    table = spark.createDataFrame(made(3, 1.0)[-5:], "vec_id long, embedding array<float>, label int")
    assert vector_codes.encode(table).count() == 0
    assert vector_codes.encode(table.where("vec_id < 0")).count() == 0


def test_repeated_and_missing_ids_and_other_lengths(spark):
    rows = [(1, [0.5] * 8, 0), (1, [0.5] * 8, 0), (None, [1.5] * 8, None), (2, [1.0] * 4, 0), (3, [], 0)]
    found = vector_codes.encode(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    assert sorted((r["vec_id"] or 0, r["code"], r["error"]) for r in found.collect()) == [(0, "02020202", 0), (1, "00000000", 0), (1, "00000000", 0)]
    with pytest.raises(ValueError):
        vector_codes.encode(spark.createDataFrame([(1, [0.5] * 6, 0)], "vec_id long, embedding array<float>, label int"))
