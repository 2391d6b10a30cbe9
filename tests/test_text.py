import unicodedata

from pyspark.sql import functions as F

from onomast.functions import text as T

NAME_CASES = [
    ("Anna-Maria Smith", "anna-maria", "anna-maria"),
    ("O’Neil", "o'neil", "o'neil"),
    ("Jean––Luc", "jean-luc", "jean-luc"),
    ("- 'Lee'", "lee", "lee"),
    ("J0hn3", "jhn", "jhn"),
    ("Dr. Jane Doe", "dr", "dr"),
    ("Smith,John", "smithjohn", "smithjohn"),
    ("Strauß", "strauss", "strauss"),
    ("José", "josé", "josé"),
    ("José", "jose", "jose"),
    ("İpek", "ipek", "ipek"),
    ("Işık", "işık", "işık"),
    ("ΝΙΚΟΣ", "νικοσ", "νικοσ"),
    ("محمد علي", "محمد", "محمد"),
    ("Mary_Jane", "mary", "maryjane"),
    ("Ann\tLee", "ann", "annlee"),
    ("Ana²", "ana²", "ana"),
    ("123", "", ""),
    ("---", "", ""),
    ("", "", ""),
    (None, "", ""),
    ("SMITH, Ann", "smith", "smith"),
]


def test_name_keys(spark):
    df = spark.createDataFrame([(c[0],) for c in NAME_CASES], "name string")
    got = df.select(
        T.normalize_ingest(F.col("name")).alias("ingest"), T.normalize_lookup(F.col("name")).alias("lookup")
    ).collect()
    for (raw, ingest, lookup), row in zip(NAME_CASES, got):
        assert (row.ingest, row.lookup) == (ingest, lookup), raw


def test_plain_letters_skip_the_cleaning_without_changing_the_key(spark):
    letters = [chr(c) for c in range(0x250) if chr(c).isalpha()]
    names = [f"{a}{b}{end}" for a in letters for b in ("", "x", "\u00c9") for end in ("", "\n", " ", " - Lee_2", "\u0301 x")]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    # A hyphen in front is stripped from the key, and sends any name through the whole cleaning.
    hyphened = F.concat(F.lit("-"), F.col("name"))
    for first_only in (True, False):
        for key in (T.normalize_ingest, T.normalize_lookup):
            rows = df.select("name", key(F.col("name"), first_only).alias("short"), key(hyphened, first_only).alias("whole"))
            assert rows.where("short <> whole").collect() == []


def test_casefold_matches_python_on_letters(spark):
    chars = [
        chr(c)
        for c in range(0x41, 0x20000)
        if not 0xD800 <= c <= 0xDFFF and unicodedata.category(chr(c)).startswith("L")
    ]
    df = spark.createDataFrame([(c,) for c in chars], "c string")
    rows = df.select("c", T.casefold(F.col("c")).alias("f")).collect()
    bad = [r.c for r in rows if r.f != r.c.casefold()]
    assert bad == []


LABEL_CASES = [
    ("M", "male"), ("Male", "male"), ("boy", "male"), ("MALE", "male"),
    ("Female.", "female"), (" Female.", "female"), ("F1", "female"), ("girl", "female"),
    ("?", "both"), ("U", "both"), ("unknown", "both"), ("other", "both"), ("Unisex", "both"),
    ("M/F", None), ("??", None), ("1", None), ("", None), (None, None), ("x", None),
]


def test_labels(spark):
    df = spark.createDataFrame([(c[0],) for c in LABEL_CASES], "raw string")
    got = [r.label for r in df.select(T.standardize_label(F.col("raw")).alias("label")).collect()]
    assert got == [c[1] for c in LABEL_CASES]


WEIGHT_CASES = [
    ("oops", 1.0), ("0", 0.0), ("-2", -2.0), ("1e3", 1000.0), ("NaN", 1.0), ("inf", 1.0), (" 12 ", 12.0),
    ("1,234", 1.0), ("2f", 1.0), ("", 1.0), (None, 1.0), (".5", 0.5), ("1.", 1.0), ("+3.5E-2", 0.035),
]


def test_weights(spark):
    df = spark.createDataFrame([(c[0],) for c in WEIGHT_CASES], "raw string")
    got = [r.w for r in df.select(T.coerce_weight(F.col("raw")).alias("w")).collect()]
    assert got == [c[1] for c in WEIGHT_CASES]


def test_split_name_list(spark):
    df = spark.createDataFrame([("Ana\nBo; Cy,, Ana",), ("   ",), ("a\r\nb;;c,",), ("",)], "t string")
    got = [r.names for r in df.select(T.split_name_list(F.col("t")).alias("names")).collect()]
    assert got == [["Ana", "Bo", "Cy", "Ana"], [], ["a", "b", "c"], []]


def test_usual_label_spellings_need_no_cleaning(spark):
    rows = [(raw, f" {raw}\t", label) for raw, label in T._USUAL_SPELLINGS.items()]
    found = spark.createDataFrame(rows, "raw string, padded string, label string").select(
        "label", T.standardize_label(F.col("raw")).alias("as_is"), T.standardize_label(F.col("padded")).alias("cleaned")
    )
    assert {"F", "Male", "unisex"} <= set(T._USUAL_SPELLINGS)
    assert all(r.as_is == r.cleaned == r.label for r in found.collect())
