"""Chat formatting, source mixing and vector search. All turns and vectors are made up for the tests."""

import hashlib
import time
from itertools import islice

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from onomast.llm import chat, mixing, mtree, vptree

SPIKED = st.lists(st.sampled_from(["<s>", "</s>", "[INST]", "[/INST]", "\\", "<", "[", "a", "\n", "é"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(SPIKED, SPIKED), max_size=4))
def test_conversations_read_back(turns):
    assert chat.parse("".join(chat.render(role, text) for role, text in turns)) == turns


def test_long_texts_that_imitate_the_template():
    """Made-up texts of over a megabyte; each is read in a few passes, not once per control string."""
    for text in ("</s>" + "<s>[INST]" * 120_000, "[/INST]" * 150_000, "</s><s>[INST]a[/INST]" * 50_000):
        start = time.process_time()
        assert chat.parse(chat.render("user", text)) == [("user", text)]
        assert time.process_time() - start < 20


def test_text_outside_a_turn_is_an_error():
    turn = chat.render("user", "hello")
    for wrong in ("x" + turn, turn + "x", turn[:-1], turn + "<s>[INST]user", "<s>[INST]" + "[/INST]" * 100_000):
        with pytest.raises(ValueError, match="no turn starts at"):
            chat.parse(wrong)


def test_conversation_digests(spark):
    rows = [(1, 1, "assistant", "</s>é"), (1, 0, "user", None), (2, None, None, "x"), (2, 0, "assistant", "b"), (2, 0, "assistant", "b")]
    rows += [(None, 0, "user", "x"), (None, 1, "assistant", "y")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.round_trips(table).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert got[1][1:5] == (2, digest("user\n\nassistant\n</s>é\n"), 5, digest("</s>é"))
    assert got[2][1:5] == (3, digest("\nx\n" + "assistant\nb\n" * 2), 2, digest("bb"))
    assert got[None][1:5] == (2, digest("user\nx\nassistant\ny\n"), 1, digest("y")) and len(got) == 3
    assert chat.round_trips(table.limit(0)).count() == 0


@settings(max_examples=100, deadline=None)
@given(st.lists(st.floats(0.0001, 100), min_size=1, max_size=12))
@example([0.5, 0.3, 0.15, 0.05])
@example([1.0, 0.0001])
def test_schedule_stays_within_one_block_of_its_targets(weights):
    n = 20_000
    order = list(islice(mixing.schedule(weights, [n] * len(weights)), n))
    served = np.cumsum(np.eye(len(weights))[order], axis=0)
    due = np.outer(np.arange(1, n + 1), np.array(weights) / sum(weights))
    assert np.abs(served - due).max() < 1 + 1e-6


def test_schedule_serves_every_block_once():
    order = list(mixing.schedule([3.0, 1.0, 0.0, 1.0], [30, 40, 5, 0]))
    assert [order.count(i) for i in range(4)] == [30, 40, 5, 0]
    assert order[-5:] == [2] * 5 and order[:40].count(0) == 30


def test_every_document_gets_one_slot(spark):
    rows = [(i, "big" if i % 3 else None if i % 2 else "small", "t") for i in range(500)] + [(7, "big", "t")]
    table = spark.createDataFrame(rows, "doc_id long, source string, text string")
    got = mixing.interleave(table, block=4).collect()
    assert sorted(r.doc_id for r in got) == list(range(500))
    assert len({(r.source, r.block) for r in got}) == len({r.slot for r in got})
    assert sorted(map(tuple, mixing.in_mixed_order(table).collect()), key=str) == sorted(rows, key=str)
    assert mixing.interleave(table.limit(0)).count() == 0


@pytest.mark.parametrize("whole", [True, False])
def test_search_agrees_with_brute_force(spark, monkeypatch, whole):
    monkeypatch.setattr("onomast.llm.blocks.SHARD_ROWS", 300)
    monkeypatch.setattr("onomast.llm.blocks.QUERY_ROWS", 20)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 8)).round(2)
    vectors[100:400] = vectors[100]
    vectors[5] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1000, None), (1020, [float("nan")] * 8), (1040, [None] * 8), (1060, [float("inf")] * 8), (7, vectors[7].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    asked = F.col("vec_id") % 20 == 0
    found = mtree.highest_products(table, asked) if whole else vptree.nearest_by_product(table, asked, relax=1.0)
    got = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    values = np.floor(64 * vectors) if whole else vectors
    for query in range(0, 900, 20):
        score = [np.multiply(values[query], v).sum() for v in values]
        others = [i for i in range(900) if i != query and (whole or i != 5)]
        assert got.pop(query) == [(i, score[i]) for i in sorted(others, key=lambda i: (-score[i], i))[:20]]
    assert not got
    few = table.where("vec_id in (20, 21, 22)")
    assert (mtree.highest_products(few, asked) if whole else vptree.nearest_by_product(few, asked)).count() == 2
    assert (mtree.highest_products(few.limit(0), asked) if whole else vptree.nearest_by_product(few.limit(0), asked)).count() == 0
