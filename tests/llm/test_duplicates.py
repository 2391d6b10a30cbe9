"""Near-duplicate documents and repeated passages against brute force. All texts are made up."""

import random

import pytest
import xxhash

from onomast.llm import graph, paragraphs, simhash


def words(seed, n):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(n)]


def edited(tokens, *places):
    return [f"new{i}" if i in places else t for i, t in enumerate(tokens)]


def test_components_of_a_path_and_a_repeated_link(spark):
    links = [(i, i + 1) for i in range(10, 30)] + [(3, 2), (2, 3), (5, 5), (None, 1)]
    found = graph.components(spark.createDataFrame(links, "a long, b long"), "a", "b")
    assert dict(map(tuple, found.collect())) == {3: 2} | dict.fromkeys(range(11, 31), 10)


def brute_fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("empty", [True, False])
def test_near_duplicate_groups(documents, empty):
    base = words(1, 400)
    rows = [(i, " ".join(edited(base, i * 7))) for i in range(10, 40)]
    rows += [(1, None), (2, ""), (3, "one two"), (3, "one two"), (4, "ONE\ttwo "), *[(50 + i, " ".join(words(i + 9, 60))) for i in range(30)]]
    rows = [] if empty else rows
    marks = {i: brute_fingerprint(t) for i, t in rows}
    root = {i: i for i in marks}
    for _ in marks:
        for a in marks:
            root[a] = min(root[b] for b in marks if (marks[a] ^ marks[b]).bit_count() <= 4)
    got = simhash.near_duplicates(documents(rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{m:016x}", root[i]) for i, m in marks.items()}
    kept = [r.doc_id for r in simhash.one_per_group(documents(rows)).collect()]
    assert set(kept) == set(root.values())


def brute_classes(rows):
    found = []
    for doc, text in rows:
        start = 0
        for content in (text or "").split("\n"):
            tokens = content.lower().split()
            if len(tokens) >= paragraphs.MIN_WORDS:
                found.append(((doc, start), {tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)}))
            start += len(tokens)
    group = list(range(len(found)))
    for _ in found:
        for i, (_, a) in enumerate(found):
            group[i] = min(group[j] for j, (_, b) in enumerate(found) if len(a & b) >= 0.8 * len(a | b))
    classes = [frozenset(found[i][0] for i in range(len(found)) if group[i] == g) for g in set(group)]
    return {c for c in classes if len(c) > 1}


def test_repeated_passages(documents):
    base = words(2, 80)
    rows = [(i, f"Intro {i}\n" + " ".join(edited(base, *range(i, i * 3)))) for i in range(1, 14)]
    rows += [(20, " ".join(base)), (21, " ".join(base).upper()), (22, None), (23, ""), (24, "short\nshort"), (25, " ".join(words(3, 90)))]
    got = {}
    every = paragraphs.repeated_paragraphs(documents(rows)).collect()
    found = [r for r in every if r.kind == "paragraph"]
    for r in found:
        got.setdefault(r.class_id, set()).add((r.doc_id, r.start))
    assert set(map(frozenset, got.values())) == brute_classes(rows)
    assert sum(not r.removed for r in found) == len(got)
    gone = {(r.doc_id, r.start + i) for r in every if r.removed for i in range(r.words)}
    kept = {r.doc_id: r.text for r in paragraphs.without_repeats(documents(rows)).collect()}
    for doc, text in rows:
        left = [w for n, w in enumerate((text or "").split()) if (doc, n) not in gone]
        assert (kept.get(doc) or "").split() == left


def test_passage_in_short_lines_between_different_neighbours(documents):
    def lines(seed, n):
        tokens = words(seed, 10 * n)
        return [" ".join(tokens[i : i + 10]) for i in range(0, 10 * n, 10)]

    rows, shared = [], set()
    for seed in range(40, 60):
        passage = lines(seed, 6)
        shared.update(passage)
        rows += [(10 * seed + i, "\n".join([*lines(1000 * seed + i, i), *passage, *lines(2000 * seed + i, 5 - i)])) for i in range(1, 5)]
        rows.append((10 * seed + 5, "\n\n".join(["Title", *passage, "End"])))
    kept = {r.doc_id: r.text for r in paragraphs.without_repeats(documents(rows)).collect()}
    for doc, text in rows:
        left = [t for t in text.split("\n") if t and (doc % 10 == 1 or t not in shared)]
        assert [t for t in kept[doc].split("\n") if t] == left


def brute_repeats(rows, length):
    """Words (document, number) of passages of at least ``length`` words that a smaller document id has too."""
    seen, gone = set(), set()
    for doc, text in sorted(rows):
        tokens = text.lower().split()
        windows = [tuple(tokens[i : i + length]) for i in range(len(tokens) - length + 1)]
        gone.update((doc, i + k) for i, w in enumerate(windows) if w in seen for k in range(length))
        seen.update(windows)
    return gone


def test_passages_inside_lines_and_across_line_breaks(documents):
    rows = []
    for n in range(30):
        passage = words(3000 + n, 51 + n)
        for copy in range(3):
            before, after = words(4000 + 10 * n + copy, 20 + 7 * n % 50), words(5000 + 10 * n + copy, 20 + 11 * n % 60)
            # In one line, with other line breaks, and in upper case at the end of a line.
            every = 10**6 if copy != 1 else 9 + n % 5
            tokens = [*before, *(w.upper() if copy == 2 else w for w in passage), *after]
            rows.append((100 * copy + n, "".join(w + ("\n" if i % every == every - 1 else " ") for i, w in enumerate(tokens))))
    rows.append((500, " ".join([*words(9000, 30), *words(3010, 61)[:50], *words(9001, 30)])))
    kept = {r.doc_id: r.text for r in paragraphs.without_repeats(documents(rows)).collect()}
    gone = brute_repeats(rows, paragraphs.PASSAGE_WORDS)
    assert len({doc for doc, _ in gone}) == 60
    for doc, text in rows:
        assert kept.get(doc, "").split() == [w for i, w in enumerate(text.split()) if (doc, i) not in gone]
    classes = {}
    for r in paragraphs.repeated_paragraphs(documents(rows)).where("kind = 'passage'").collect():
        classes.setdefault(r.class_id, set()).add(r.doc_id)
    assert sorted(map(sorted, classes.values())) == [[n, 100 + n, 200 + n] for n in range(30)]


def test_text_left_between_removed_words():
    text = " a  b\nc d e\n\nf g "
    assert paragraphs.without_words(text, [2], [5]) == " a  b\n\nf g "
    assert paragraphs.without_words(text, [0, 1, 4], [1, 3, 5]) == "d\n\nf g "
    assert paragraphs.without_words(text, [5], [7]) == " a  b\nc d e "
    assert paragraphs.without_words(text, [0], [7]) == ""


def test_near_copies_in_short_lines(documents):
    tokens = words(50, 130)
    texts = [edited(tokens, *places) for places in ((), (20,))]
    rows = [(i, "\n".join(" ".join(t[k : k + 13]) for k in range(0, 130, 13))) for i, t in enumerate(texts)]
    kept = {r.doc_id: r.text for r in paragraphs.without_repeats(documents(rows)).collect()}
    assert kept[0] == rows[0][1] and "new20" not in kept.get(1, "")


def test_lines_that_repeat_at_once_stay_whole_once(documents):
    rows = [(1, "\n".join(["one two three four"] * 12)), (2, "\n".join(f"line {i} of a list" for i in range(30)))]
    kept = {r.doc_id: r.text for r in paragraphs.without_repeats(documents(rows)).collect()}
    assert kept == dict(rows)


def test_texts_that_share_an_id(documents):
    one, two, three = (" ".join(words(i, 60)) for i in (31, 32, 33))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, two), (None, three), (5, three)]
    left = sorted(r.text for r in simhash.one_per_group(documents(rows[:4])).collect())
    assert left == sorted([one, one, two])
    left = [(r.doc_id, r.text) for r in paragraphs.without_repeats(documents(rows)).collect()]
    assert sorted(left, key=str) == sorted([(1, one), (1, one), (None, two), (None, three)], key=str)


def test_no_documents(documents):
    assert paragraphs.repeated_paragraphs(documents([])).count() == 0
    assert paragraphs.without_repeats(documents([])).count() == 0
