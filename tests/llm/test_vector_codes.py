"""Vector codes against plain k-means on whole numbers."""

import math

import numpy as np
import pytest

from coverwise.llm import vector_codes


def plain(vectors, n_parts, n_entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    parts = np.array([[math.floor(256 * x) for x in v] for v in vectors], np.int64).reshape(len(vectors), n_parts, -1)
    books = parts[:n_entries].transpose(1, 0, 2).copy()
    for step in range(rounds + 1):
        apart = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = apart.argmin(axis=2)
        if step < rounds:
            for part in range(n_parts):
                for entry in range(books.shape[1]):
                    own = parts[codes[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own) if len(own) else books[part, entry]
    return codes, apart.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("scale", [1.0, 500_000.0])
def test_same_as_plain_rounds(spark, scratch, scale):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 8)) * 0.05 + draw.integers(0, 3, size=(400, 8))
    vectors = vectors / np.abs(vectors).max() * scale
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist(), k % 3 or None, 0) for k, v in enumerate(vectors)]
    odd = [None, [], [1.0] * 7 + [None], [float("nan")] * 8, [float("inf")] * 8, [1.0] * 5]
    rows += [(1000 + k, v, 1, 0) for k, v in enumerate(odd)]
    coded = vector_codes.compress(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, error int"), f"{scratch}/v", 4, 10, 4)
    codes, errors, books = plain(vectors, 4, 10, 4)
    found = sorted(vector_codes.label_errors(coded.vectors).collect(), key=lambda r: r.vec_id)
    assert np.array_equal(coded.codebooks, books)
    assert [(r.vec_id, list(r.code), r.error) for r in found] == [(k, codes[k].tolist(), errors[k]) for k in range(400)]
    assert all(r.label_error == sum(errors[k] for k in range(400) if (k % 3 or None) == r.label) for r in found)


def test_bounds_spare_comparisons(monkeypatch):
    draw = np.random.default_rng(4)
    centres = draw.integers(-2000, 2000, size=(1, 8, 4))
    parts = (centres[0][draw.integers(0, 8, 500)] + draw.integers(-9, 9, size=(500, 4)))[:, None]
    codes, bounds, stamps = np.zeros((500, 1), np.uint8), np.full((500, 1), -1.0), np.zeros((500, 1), np.uint8)
    compared = []
    monkeypatch.setattr(vector_codes, "squared_distances", lambda p, e, f=vector_codes.squared_distances: compared.append(len(p)) or f(p, e))
    history = [centres]
    for step in range(4):
        vector_codes.reassigned(parts, codes, bounds, stamps, history, vector_codes.farthest_others(history))
        history.append(centres + (step + 1) % 2)  # entries move to and fro, so the net way stays short
    assert compared == [500]


def test_few_or_no_vectors(spark, scratch):
    rows = spark.createDataFrame([(2, [0.5, -0.001], None), (1, [1.0, 2.0], 7)], "vec_id int, embedding array<float>, label int")
    coded = vector_codes.compress(rows, f"{scratch}/a", 16, 64, 2)
    assert sorted((r.vec_id, r.code[0], r.error) for r in coded.vectors.collect()) == [(1, 0, 0), (2, 1, 0)]
    assert vector_codes.label_errors(vector_codes.compress(rows.limit(0), f"{scratch}/b").vectors).count() == 0
