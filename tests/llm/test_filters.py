"""Toxicity, URL verdicts and page texts. All texts, addresses and labels are made up for the tests."""

import random

from onomast.llm import pages, toxicity, urls


def test_automaton_agrees_with_edit_distance():
    stems = ["idiot", "worthless", "vequ"]
    automaton = toxicity.LexiconAutomaton(stems)

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            before, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
        return row[-1]

    rng = random.Random(5)
    for _ in range(3000):
        word = list(rng.choice(stems))
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(word) + 1)
            word[at : at + rng.randrange(2)] = rng.choice(["", "x", "e", "i"])
        word = "".join(word)
        exact = [i for i, s in enumerate(stems) if word.startswith(s)]
        near = [(distance(word, s), i) for i, s in enumerate(stems) if distance(word, s) <= toxicity.allowed_errors(s)]
        want = (exact[0], 0) if exact else (min(near)[1], min(near)[0]) if near else None
        assert automaton.match(word) == want, word


def test_joined_words_are_read_one_by_one():
    reader = toxicity.Reader({"idiot": 3.0, "stupid": 2.0})
    tokens = ["l'idiot", "you-idiot!", "so/stupid", "id1ot", "calm", "1/2", "(an-idoit,stupid)"]
    assert reader.hits(tokens) == [(0, 0, 0), (1, 0, 0), (2, 1, 0), (3, 0, 1), (6, 1, 0)]


def test_quotation_counts_less_than_address():
    quoted, plain = 'he said "idiot" twice'.split(), "you are an idiot now".split()
    assert toxicity.context_score(quoted, 2) < 0.5 < toxicity.context_score(plain, 3)


def test_scores_separate_toxic_documents(spark, documents):
    rng = random.Random(1)
    calm = ["the", "river", "runs", "past", "green", "hills", "every", "morning"]
    rows, labels = [], []
    for i in range(400):
        text = rng.choices(calm, k=30)
        if i % 8 == 0:
            text[rng.randrange(30)] = rng.choice(["grumbox", "grumboxes"])
        rows.append((i, " ".join(text)))
        labels.append((i, int(i % 8 == 0)))
    rows += [(900, None), (901, ""), (902, "what a grumbax day"), (902, "what a grumbax day")]
    marked = spark.createDataFrame([*labels, (900, None)], "doc_id long, toxic int")
    got = toxicity.held_out_scores(documents(rows), marked).collect()
    assert len(got) == len(rows)
    wrong = [r for r in got if r.doc_id < 400 and r.predicted != int(r.doc_id % 8 == 0)]
    assert not wrong and {r.held_out for r in got} == {True, False}
    score = {r.doc_id: r.score for r in got}
    assert score[902] > score[900] == score[901]
    assert toxicity.held_out_scores(documents([]), marked).count() == 0


def test_url_verdicts(spark):
    rows = [
        (1, "https://WWW.Example.NET/en/1?x=1"), (2, "http://a.net/x"), (3, "http://a.net"), (4, None), (5, "no scheme/x"), (6, ""),
        (7, "http://example.com/de/#top"), (8, "http://example.com/d"), (9, "http://xexample.com/de/1"), (10, "http://b.org/fr/?q"), (10, "http://b.org/fr/?q"),
    ]
    table = spark.createDataFrame(rows, "page_id long, url string")
    got = urls.verdicts(table, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]).collect()
    assert len(got) == len(rows) and {r.verdict for r in got} == {"allow", "block"}
    found = {r.page_id: (r.host, r.path, r.rule) for r in got}
    assert found == {
        1: ("www.example.net", "/en/1", "example.net/en/"), 2: ("a.net", "/x", "net/"), 3: ("a.net", "", None), 4: ("", "", None),
        5: ("", "", None), 6: ("", "", None), 7: ("example.com", "/de/", "example.com/de/"), 8: ("example.com", "/d", None),
        9: ("xexample.com", "/de/1", None), 10: ("b.org", "/fr/", "org/fr/"),
    }
    assert urls.verdicts(table.limit(0), ["net/"], []).count() == 0


def test_trees_judge_hosts_that_they_never_saw(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1200):
        bad, host = i % 2, f"{rng.choice(['shop', 'blog', 'info'])}{i // 4}.{rng.choice(['com', 'org'])}"
        path = "/" + "".join(rng.choices("0123456789abcdef", k=30)) + "?a=1&b=2&c=3" if bad else "/" + "/".join(rng.choices(["news", "sport", "city"], k=2))
        rows.append((i, f"http://{host}{path}", host, path.split("?")[0], bad))
    table = spark.createDataFrame(rows, "key long, url string, host string, path string, blocked int")
    held_out = "xxhash64(host) % 3 = 0"
    got = urls.judge(table.where(held_out).drop("blocked"), table.where(f"NOT {held_out}").drop("key")).collect()
    assert len(got) > 200
    assert sum((r.verdict == "block") == bool(rows[r.key][4]) for r in got) > 0.95 * len(got)


ARTICLE = (
    "<html><head><title>T</title><script>var a='</p>';</script></head><body><nav><a>Menu</a></nav><article><h1>Head &amp; more</h1>"
    "<p><b>One\n two<br>three<p>Four</p></article><div class='comments'>First!</div><footer>End</footer></body></html>"
)
PLAIN = "<body><div class='x1'><ul><li>Home</ul></div><div class='x2'><p>Text {0} of a page</p><p>More {0}</p></div><div class='x3'>Same notice</div></body>"


def test_page_texts(spark):
    rows = [(1, "http://a.org/1", ARTICLE), (2, "http://a.org/2", None), (3, None, ""), (4, "http://a.org/4", "<p>bare")]
    rows += [(10 + i, f"http://b.org/{i}", PLAIN.format(i)) for i in range(5)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, host string")
    got = {r.page_id: r.text for r in pages.extract(table).collect()}
    want = {1: "Head & more\n\nOne two three\n\nFour", 2: "", 3: ""} | {10 + i: f"Text {i} of a page\n\nMore {i}" for i in range(5)}
    assert {k: v for k, v in got.items() if k != 4} == want and len(got) == len(rows)
    assert pages.extract(table.limit(0)).count() == 0


def test_text_that_repeats_inside_articles_goes(spark):
    page = "<body><article><h1>Title {0}</h1><p>Story {0}</p><p class='box'>Call us now</p><div class='x7'>Send a letter</div><p>All rights kept</p></article></body>"
    rows = [(i, f"http://c.org/{i}", page.format(i)) for i in range(4)]
    # Copies of one page say nothing about what repeats.
    rows += [(10 + i, f"http://d.org/{i}", page.format(1)) for i in range(4)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = "Title 1\n\nStory 1\n\nCall us now\n\nSend a letter\n\nAll rights kept"
    assert got == {i: f"Title {i}\n\nStory {i}" for i in range(4)} | {10 + i: whole for i in range(4)}


def test_headings_and_cells_of_an_article_stay(spark):
    page = (
        "<body><article><h1>Title {0}</h1><h2>Summary</h2><p>Story {0}</p><p>In short</p><div class='x7'>Send a letter</div>"
        "<table><tr><th>Size</th><td>{0}1</td><td>{0}2</td></tr></table><p>All rights kept</p></article></body>"
    )
    rows = [(i, f"http://f.org/{i}", page.format(i)) for i in range(4)]
    # An article without any text of its own is whole, though the pages around it differ.
    rows += [(10 + i, f"http://g.org/{i}", f"<body><nav>Menu {i}</nav><article><p>One</p><p>Two</p></article></body>") for i in range(4)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    want = "Title {0}\n\nSummary\n\nStory {0}\n\nIn short\n\nSize\n\n{0}1\n\n{0}2"
    assert got == {i: want.format(i) for i in range(4)} | {10 + i: "One\n\nTwo" for i in range(4)}


def test_each_layout_of_a_host_has_its_template(spark):
    rows = []
    for layout in range(12):
        page = f"<body><div class='m{layout}'>Home {{1}}</div><div class='t{layout}'><p>Text {{0}} of a page</p><p>More {{0}}</p></div></body>"
        rows += [(10 * layout + i, f"http://e.org/{layout}/{i}", page.format(i, "ab"[i % 2])) for i in range(5)]
    got = {r.page_id: r.text for r in pages.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Text {i % 10} of a page\n\nMore {i % 10}" for i, _, _ in rows}
