"""Cuts and layouts of fill-in-middle texts against a plain reading of the rules. All texts are made up."""

import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from onomast.llm import infilling

UNITS = {"token": r"[A-Za-z]+|[^A-Za-z]", "line": r"[^\n]*\n|[^\n]+"}


def laid_out(doc_id, text, unit):
    """Form, prefix, middle and output of one document."""
    text = text or ""
    units = re.findall(UNITS[unit], text)
    digest = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, plain, order = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted(d % (len(units) + 1) for d in (one, other))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or re.search("<[PSM]>", text) or plain % 100 >= 90:
        return len(units), "plain", None, None, text
    output = f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 20 else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return len(units), "spm" if order % 100 < 20 else "psm", len(prefix), len(middle), output


@pytest.mark.parametrize("unit", UNITS)
def test_layouts(documents, unit):
    texts = [None, "", "a", "\n", "\n\nab\n", "word", "two words", "Ünïcode ß 漢字 😀x😀 end", "it is <S> marked", "<P", "<<S", "a1b22 c_d\r\ne", "x" * 70_000, "ab cd\n" * 9_000]
    rows = [(i, texts[i % len(texts)]) for i in range(140)] + [(3, "again"), (3, "again"), (None, "no id at all")]
    docs = documents(rows)
    got = infilling.rearrange(docs, unit, keep=("doc_id", "text", "source"))
    got = got.withColumn("back", infilling.restored(got["output"], got["form"])).collect()
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == laid_out(r.doc_id, r.text, unit)
        assert r.back == (r.text or "")


def test_no_documents(documents):
    assert infilling.digests(documents([])).count() == 0


def test_ranks():
    symbols = np.random.default_rng(1).integers(0, 3, 1000).astype(np.uint8)
    matrix = infilling.WaveletMatrix(symbols)
    places = np.arange(1001)
    for symbol in range(3):
        assert matrix.rank(symbol, places).tolist() == [0, *np.cumsum(symbols == symbol)]


def test_texts_that_start_within_a_buffer():
    texts = pa.array(["skipped", "ab c", "", "d"]).slice(1)
    found, edges = infilling.classes(texts)
    assert edges.tolist() == [0, 4, 4, 5]
    assert found.tolist() == [infilling.LINE, infilling.WITHIN, infilling.TOKEN, infilling.TOKEN, infilling.LINE]
