"""Language identification on made-up languages, with words that were never learned."""

import random

from onomast.llm import language

SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"], "cc": ["ção", "lho", "nha", "qué"]}


def text(lang, seed, n=40):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def labelled(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")


def test_known_and_unseen_words(spark):
    rows = [(i, text(lang, f"{lang}{i}"), lang, "x") for lang in SYLLABLES for i in range(60)]
    rows += [(None, None, "aa", "x"), (1, text("aa", 1), None, "x"), (2, "", "bb", None), (2, "", "bb", None)]
    model = language.fit(labelled(spark, rows))
    assert model.languages == ["aa", "bb", "cc"]
    asked = [(i, text(lang, f"new {lang}{i}", 5), lang, "x") for lang in SYLLABLES for i in range(60)]
    assert not all(w in model.words for _, t, *_ in asked for w in t.split())
    got = language.identify(labelled(spark, asked), model).collect()
    assert sum(r.lang_pred == r.lang for r in got) >= 0.98 * len(got)
    assert all(1 / 3 <= r.score <= 1 for r in got)


def test_odd_texts(spark):
    model = language.fit(labelled(spark, [(1, "kato mi", "aa", "x"), (2, "kato mi " * 3, "aa", "x"), (3, "sein", "bb", "x")]))
    odd = [None, "", " \n", "12 + 3² = _", "漢字", "KATO", "mi" * 50_000]
    got = language.identify(labelled(spark, [(i, t, None, "x") for i, t in enumerate(odd)]), model)
    got = {r.doc_id: (r.lang_pred, r.score) for r in got.collect()}
    assert [got[i] for i in range(4)] == [("und", 0.0)] * 4
    # Letters that no language has say nothing, so the language with most words wins.
    assert [got[i][0] for i in range(4, 7)] == ["aa"] * 3


def test_words_join_letters_only():
    assert language.words("M² m x2y l'Été³a") == {"m": 2, "x": 1, "y": 1, "l": 1, "été": 1, "a": 1}


def test_scores_are_log_frequencies(spark):
    model = language.fit(labelled(spark, [(1, "ab ab cd", "aa", "x"), (2, "ab ef", "bb", "x")]))
    row = model.word_scores[model.words["ab"]]
    assert abs(row[0] - language.np.log(2.5 / 4)) < 1e-6 and abs(row[1] - language.np.log(1.5 / 3)) < 1e-6
    assert "abx" not in model.words
    # An unseen word: each position counts by its longest known n-gram.
    parts = [gram_scores(model, g) for g in (" ab", "ab", "b")]
    assert abs(model.by_letters(["abx", "?"]) - [sum(parts) / 3, [0, 0]]).max() < 1e-6


def gram_scores(model, gram):
    """Scores of a known n-gram, found by the key of its first position in a word of its own."""
    word = gram.strip()
    keys, scores = model.grams[len(gram) - 1]
    key = list(language.grams([word])[1])[len(gram) - 1][0 if gram.startswith(" ") else 1]
    return scores[list(keys).index(key)]


def test_nothing_to_learn_from(spark):
    model = language.fit(labelled(spark, []))
    got = language.identify(labelled(spark, [(1, "some text", "aa", "x")]), model).first()
    assert (got.lang_pred, got.score) == ("und", 0.0)
    assert language.identify(labelled(spark, []), model).count() == 0
