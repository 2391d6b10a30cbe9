"""Compressed vectors against comparing every part with every codebook entry."""

import math
import random

import numpy as np
import pytest

from onomast.llm import codes


def brute(rows, parts, entries, rounds, scale):
    """Codes, errors and codebooks of (id, whole vector) rows."""
    rows = sorted(rows)
    width = -(-len(rows[0][1]) // parts)
    cut = [[[*v, *[0] * (parts * width - len(v))][p * width : (p + 1) * width] for _, v in rows] for p in range(parts)]
    books = [column[:entries] for column in cut]

    def distance(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def nearest(part, book):
        return min(range(len(book)), key=lambda e: (distance(part, book[e]), e))

    for _ in range(rounds):
        for p, column in enumerate(cut):
            owned = [nearest(part, books[p]) for part in column]
            for e in range(len(books[p])):
                mine = [part for part, o in zip(column, owned) if o == e]
                if mine:
                    books[p] = [*books[p][:e], [sum(c) // len(mine) for c in zip(*mine)], *books[p][e + 1 :]]
    found = []
    for i, (key, _) in enumerate(rows):
        code = [nearest(cut[p][i], books[p]) for p in range(parts)]
        found.append((key, "".join(f"{c:02x}" for c in code), sum(distance(cut[p][i], books[p][c]) for p, c in enumerate(code))))
    return found, books


@pytest.mark.parametrize("rows", [3, 700])
def test_codes(spark, rows):
    rng = random.Random(rows)
    vectors = [(i, [rng.choice((-0.5, 0.25, rng.gauss(0, 0.3))) for _ in range(10)], rng.choice((None, "a", "b"))) for i in range(rows)]
    vectors += [(5000 + i, [0.125] * 10, "a") for i in range(rows)] + [(5001, [0.25] * 10, "b")]
    odd = [(-1, None, "a"), (-2, [0.5] * 9 + [None], "a"), (-3, [math.nan] * 10, "a"), (-4, [math.inf] * 10, "a"), (-5, [], None), (9000, [1.0], "a")]
    table = spark.createDataFrame([(*v, "x") for v in vectors + odd], "vec_id long, embedding array<double>, label string, error string")
    got, books = codes.compress(table, parts=4, entries=16, scale=100)
    got = codes.with_label_error(got).collect()
    want, want_books = brute([(i, [math.floor(100 * x) for x in v]) for i, v, _ in vectors], 4, 16, 2, 100)
    assert sorted((r.vec_id, r.code, r.error) for r in got) == sorted(want)
    assert books.entries.tolist() == want_books
    sums = {label: sum(r.error for r in got if r.label == label) for label in (None, "a", "b")}
    assert all(r.label_error == sums[r.label] for r in got)


def test_balls_hold_their_points():
    parts = np.random.default_rng(3).integers(-40, 40, (3000, 3))
    tree = codes.Tree(parts)
    assert (tree.points[tree.row_point] == parts).all() and tree.counts[0] == 3000
    assert tree.end[0] == len(tree.points) and (tree.end - tree.begin)[tree.left < 0].max() <= codes.LEAF_POINTS
    balls, _, points, _ = tree.owners(np.array([[-30, 0, 0], [30, 0, 0]]))
    # Most points go to an entry with a whole ball, without being looked at.
    assert len(points) < 0.5 * len(tree.points) and len(balls)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert codes.codes_and_errors(table).count() == 0
