import hashlib
import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from onomast.llm import bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
with open(RANKS, "rb") as f:
    ENCODER = bpe.Encoder(f.read())
ORACLE = tiktoken.Encoding("oracle", pat_str=PATTERN, mergeable_ranks=ENCODER.ranks, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text(alphabet="ab sdtrevml'' \n\t 　!.09é漢😀", max_size=40), max_size=6))
def test_encodes_like_the_public_library_and_decodes_back(texts):
    ids, offsets, counts = ENCODER.encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1]) if texts else []
    assert [p.tolist() for p in parts] == [ORACLE.encode_ordinary(t) for t in texts]
    assert ENCODER.decode(ids, offsets, counts)[0].tobytes() == "".join(texts).encode()


def test_every_code_point():
    """Blocks of code points with a letter, a digit and a blank between them, also those newer than Python's Unicode tables."""
    points = [chr(i) for i in range(0x40000) if not 0xD800 <= i < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}" for c in points[i : i + 4096]) for i in range(0, len(points), 4096)]
    ids, _, counts = ENCODER.encode(texts)
    parts = np.split(ids, np.cumsum(counts)[:-1])
    assert [p.tolist() for p in parts] == [ORACLE.encode_ordinary(t) for t in texts]


def test_very_long_piece():
    text = "x" * 5000 + "ab" * 3000
    assert ENCODER.encode([text])[0].tolist() == ORACLE.encode_ordinary(text)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "It's fine."), (3, "It's fine.")]])
def test_digests(documents, rows):
    got = sorted(map(tuple, bpe.token_digests(documents(rows), RANKS).collect()))

    def digest(raw):
        return hashlib.sha256(raw).hexdigest()

    ids = [(i, ORACLE.encode_ordinary(t or ""), t or "") for i, t in rows]
    assert got == sorted((i, len(x), digest(",".join(map(str, x)).encode()), digest(t.encode())) for i, x, t in ids)
