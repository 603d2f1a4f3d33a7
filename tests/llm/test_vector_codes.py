"""Vector codes on made-up vectors, compared with plain distance tables."""

import hashlib
from collections import defaultdict

import numpy as np

from parley.llm.vector_codes import SliceIndex, compress_vectors


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """(code, error, label_error) by id and the codebooks' digest, from full distance tables."""
    kept = sorted((i, v, label) for i, v, label in rows if v and all(x is not None and np.isfinite(x) for x in v))
    vectors = np.floor(np.array([v for _, v, _ in kept], float) * 1024).astype(np.int64)
    split = np.stack(np.split(vectors, parts, axis=1), axis=1)
    books = split[:entries].transpose(1, 0, 2).copy()

    def assign():
        far = np.stack([((split[:, p, None] - books[p][None]) ** 2).sum(axis=2) for p in range(parts)], axis=1)
        return far.argmin(axis=2), far.min(axis=2).sum(axis=1)

    for _ in range(rounds):
        nearest, _ = assign()
        for p in range(parts):
            for e in range(books.shape[1]):
                if (own := nearest[:, p] == e).any():
                    books[p, e] = split[own, p].sum(axis=0) // own.sum()
    nearest, error = assign()
    by_label = defaultdict(int)
    for (_, _, label), e in zip(kept, error.tolist()):
        by_label[label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return {i: ("".join(f"{n:02x}" for n in code), e, by_label[label])
            for (i, _, label), code, e in zip(kept, nearest.tolist(), error.tolist())}, digest


def test_slices_hold_every_nearest_entry():
    rng = np.random.default_rng(5)
    for count, spread in ((1, 9), (70, 3), (256, 400), (256, 2)):
        entries = rng.integers(-spread, spread + 1, (count, 6))
        vectors = np.concatenate([rng.integers(-2 * spread, 2 * spread + 1, (300, 6)), entries, [[10 ** 7] * 6]])
        far = ((vectors[:, None] - entries[None]) ** 2).sum(axis=2)
        entry, distance = SliceIndex(entries).nearest(vectors)
        assert entry.tolist() == far.argmin(axis=1).tolist() and distance.tolist() == far.min(axis=1).tolist()


def test_codes_equal_plain_assignment(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((9, 16))
    rows = [(i, [float(np.float32(x)) for x in centres[i % 9] + .2 * rng.standard_normal(16)], None if i % 4 == 0 else i % 3)
            for i in range(400)]
    rows += [(400 + i, rows[i][1], 1) for i in range(5)]  # repeated vectors
    odd = [(900, None, 1), (901, [float("nan")] * 16, 1), (902, [None] * 16, 1), (903, [float("inf")] + [0.0] * 15, None)]
    table = spark.createDataFrame([(*r, 1, "x") for r in rows + odd],
                                  "vec_id long, embedding array<float>, label int, error int, code string").repartition(3)
    for entries in (256, 40):
        codes, digest = plain_codes(rows + odd, entries=entries)
        found = compress_vectors(table, entries=entries).collect()
        assert {r.vec_id: (r.code, r.error, r.label_error) for r in found} == codes
        assert {r.codebooks_sha256 for r in found} == {digest} and len(found) == len(rows)


def test_odd_lengths_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert compress_vectors(spark.createDataFrame([], schema)).count() == 0
    mixed = spark.createDataFrame([(1, [1.0] * 6, None), (None, [1.0] * 6, None), (3, [1.0], 2), (4, [], 2), (5, [3e38] * 6, 2)], schema)
    assert sorted((r.vec_id or 0, r.error) for r in compress_vectors(mixed).collect()) == [(0, 0), (1, 0), (5, 0)]
