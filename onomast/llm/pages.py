"""Main text of web pages, by templates deduced from the pages of each host.

The tags that lay out a page (with their class names and the tags around them)
are its tokens. Pages of a host with the same tokens have one layout, and each
layout gets a template of its own, however many others the host has. Blocks of
text are tokens too. One that occurs on just the pages that its element occurs on
forms an equivalence class with it and belongs to the template. That takes at least
``SEVERAL`` pages that are not all copies of one.

Inside an article, text of the template is dropped only where its place marks it as a
notice: in an element without any text of the page's own, or behind all such text.
Headings always stay, as does an article that has no text of its own.

Menus, adverts and the like are also skipped by what they are called. The article
is the element called so. A layout that names none gets the innermost element with
most of the text that differs from page to page.

Occurrence vectors are never built. Each layout token keeps the sum, over its pages,
of its count times a hash of the page; equal vectors have equal sums. A block only
occurs where its element does, so equal numbers of pages mean the same pages.

* Null and empty pages have an empty text, as have pages without an article's text.
* Repeated rows are extracted alike, whatever their host; extra columns are ignored.
* A null address counts as a host without a name. An empty table gives an empty result.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from onomast.llm.arrow import map_arrow
from onomast.llm.urls import host_and_path
from onomast.session import new_run_dir, write_table

# Elements whose content is never page text.
SILENT = "script|style|noscript|template|title|svg|iframe|object|textarea|select|button|head"
_SILENT = re.compile(rf"<!--.*?(?:-->|\Z)|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|(?=<body\b)|\Z)", re.DOTALL | re.IGNORECASE)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*\"[^\"]*\"|=\s*'[^']*'|[^>])*+)>|<[!?][^>]*>")
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
LAYOUT = frozenset("body div nav header footer main article section aside form ul ol dl table menu dialog details fieldset".split())
BLOCK = LAYOUT | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre tr td th hr caption figure figcaption address summary".split())
SKIPPED_TAGS = frozenset("nav aside form footer menu dialog".split())
ARTICLE_TAGS = frozenset("article main".split())
# Words in class names and ids that mark what is not part of an article.
SKIPPED_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login masthead "
    "menu modal nav navbar navigation newsletter notice popup promo related replies reply respond search share sharing sidebar social sponsor "
    "sponsored subscribe widget".split()
)
HEADING = re.compile(r"h[1-6]\b")
# Pages that a text must repeat on to belong to a template.
SEVERAL = 3
MODULUS = (1 << 61) - 1


@lru_cache(maxsize=50_000)
def _element(parent: int, tag: str, attributes: str) -> tuple[int, str]:
    """The token of an opened layout element, and what its names say: skip, main or nothing."""
    names = " ".join(sorted("".join(x) for x in _NAMED.findall(attributes))).lower()
    words = [w for w in re.split(r"[^a-z]+", names) if w]
    # Long numbers tell pages apart, not their layout.
    layout = re.sub(r"\d{3,}", "#", names)
    token = xxhash.xxh64_intdigest(f"{parent} {tag} {layout}") >> 3
    if tag in SKIPPED_TAGS or SKIPPED_WORDS.intersection(words):
        return token, "skip"
    return token, "main" if tag in ARTICLE_TAGS or "main" in words or "article" in words else ""


@lru_cache(maxsize=50_000)
def _block(tag: str, attributes: str) -> str:
    """What a block inside a layout element is called."""
    return re.sub(r"\d{3,}", "#", " ".join([tag, *sorted("".join(x) for x in _NAMED.findall(attributes))]).lower())


def _hash(*parts: object) -> int:
    return xxhash.xxh64_intdigest(" ".join(map(str, parts)).encode("utf-8", "surrogatepass")) >> 3


def walk(page: str) -> Iterator[tuple[str, object, str]]:
    """The page's layout as events: open (token, name's role), close (token), text and break (the opened block's name)."""
    page = _SILENT.sub(" ", page)
    stack: list[tuple[str, int]] = []
    at = 0
    for found in _TAG.finditer(page):
        if found.start() > at:
            yield "text", page[at : found.start()], ""
        at = found.end()
        tag = (found[2] or "").lower()
        if tag in LAYOUT:
            if not found[1]:
                token, role = _element(stack[-1][1] if stack else 0, tag, found[3])
                if tag == "header" and not any(name in ARTICLE_TAGS for name, _ in stack):
                    role = "skip"
                stack.append((tag, token))
                yield "open", token, role
            elif any(name == tag for name, _ in stack):
                while True:
                    name, token = stack.pop()
                    yield "close", token, "" if name == tag else "implied"
                    if name == tag:
                        break
        elif tag in BLOCK:
            yield "break", "" if found[1] else _block(tag, found[3]), ""
        elif tag == "br":
            yield "text", " ", ""
    if at < len(page):
        yield "text", page[at:], ""
    while stack:
        yield "close", stack.pop()[1], "implied"


def text_blocks(events: list[tuple[str, object, str]]) -> Iterator[tuple[int, int, str, bool]]:
    """Event number, block token and text of each block of text, and whether it is a heading, in order.

    The number is that of the event that ends the block.
    """
    stack, name, held = [0], "", []
    for at, (kind, value, _) in enumerate([*events, ("break", "", "")]):
        if kind == "text":
            held.append(html.unescape(value))
            continue
        text = " ".join("".join(held).split())
        if text:
            yield at, _hash(stack[-1], name), text, bool(HEADING.match(name))
        held.clear()
        name = value if kind == "break" else ""
        if kind == "open":
            stack.append(value)
        elif kind == "close":
            stack.pop()


def layout_of(events: list[tuple[str, object, str]]) -> int:
    """Equal for pages with the same layout tokens."""
    return _hash(*sorted({value for kind, value, _ in events if kind == "open"}))


def _token_counts(pages: DataFrame) -> DataFrame:
    """Per host, layout and token: pages, occurrence sums of both ends, role, parent, and how much text it holds and whether that varies.

    Blocks have the role ``block``, and their texts the role ``text``; what varies of a text is the page around it.
    """
    names = ["host", "layout", "token", "parent", "role", "pages", "opened", "closed", "length", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int, int], list] = {}
            seen: dict[tuple[str, int], int] = defaultdict(int)
            for key, host, page in zip(*(batch.column(c).to_pylist() for c in ("key", "host", "html")), strict=True):
                mark = xxhash.xxh64_intdigest(str(key)) % MODULUS
                opened, closed, texts = defaultdict(int), defaultdict(int), defaultdict(list)
                facts, stack = {0: (0, "")}, [0]
                events = list(walk(page))
                layout = layout_of(events)
                for kind, value, role in events:
                    if kind == "open":
                        facts.setdefault(value, (stack[-1], role))
                        opened[value] += 1
                        stack.append(value)
                    elif kind == "close":
                        closed[value] += role != "implied"
                        stack.pop()
                    elif kind == "text":
                        texts[stack[-1]].append(value)
                blocks = [(block, text) for _, block, text, _ in text_blocks(events)]
                whole = _hash(*[text for _, text in blocks])
                for block, text in blocks:
                    facts.setdefault(block, (0, "block"))
                    facts.setdefault(_hash(block, text), (block, "text"))
                for token, (parent, role) in facts.items():
                    text = "".join(texts[token])
                    digest = whole if role == "text" else _hash(text)
                    row = sums.setdefault((host, layout, token), [parent, role, 0, 0, 0, 0, digest, digest])
                    row[2] += 1
                    row[3] = (row[3] + mark * (opened[token] if token else 1)) % MODULUS
                    row[4] = (row[4] + mark * closed[token]) % MODULUS
                    row[5] += len(text)
                    row[6], row[7] = min(row[6], digest), max(row[7], digest)
                    seen[host, token] += 1
            # A text that is missing here on a page with its block cannot belong to a template.
            rows = [(*key, *row) for key, row in sums.items() if row[1] != "text" or seen[key[0], key[2]] == seen[key[0], row[0]]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=names)

    schema = "host string, layout long, token long, parent long, role string, pages long, opened long, closed long, length long, low long, high long"
    total = lambda c: F.pmod(F.sum(F.col(c).cast("decimal(38,0)")), F.lit(MODULUS)).cast("long").alias(c)
    return (
        map_arrow(pages, run, schema)
        .groupBy("host", "layout", "token")
        .agg(F.min("parent").alias("parent"), F.min("role").alias("role"), F.sum("pages").alias("pages"), total("opened"), total("closed"), F.sum("length").alias("length"), F.min("low").alias("low"), F.max("high").alias("high"))
    )


def deduce(tokens: list[dict]) -> tuple[list[int], list[int]]:
    """A layout's template: its texts, and the element that holds the article if none is called so.

    ``pages``, ``low`` and ``high`` cover all layouts of the host.
    """
    fixed = [t["token"] for t in tokens if t["role"] == "text"]
    tokens = [t for t in tokens if t["role"] != "text"]
    if any(t["role"] == "main" for t in tokens):
        return fixed, []
    valid = {t["token"]: t for t in tokens if t["token"] and t["opened"] == t["closed"]}
    everywhere = next((t["opened"] for t in tokens if t["token"] == 0), None)

    def inside(token: int, roles: tuple[str, ...]) -> bool:
        parent = valid[token]["parent"]
        while parent in valid:
            if valid[parent]["role"] in roles:
                return True
            parent = valid[parent]["parent"]
        return False

    # No element is named as the article. Text that is the same on all of several pages belongs to the template.
    free = {t: x for t, x in valid.items() if x["role"] != "skip" and not inside(t, ("skip",))}
    own = {t: x["length"] if x["low"] != x["high"] or x["pages"] == 1 else 0 for t, x in free.items()}
    held = dict(own)
    for token in own:
        parent, seen = free[token]["parent"], {token}
        while parent in free and parent not in seen:
            held[parent] += own[token]
            seen.add(parent)
            parent = free[parent]["parent"]
    # Of the elements that every page has once, the innermost with most of the text.
    root = {t: n for t, n in held.items() if free[t]["opened"] == everywhere and n > 0}
    rich = [t for t, n in root.items() if 2 * n > sum(own.values())]
    return fixed, sorted(rich, key=lambda t: (held[t], t))[:1]


def templates(pages: DataFrame) -> DataFrame:
    """``host`` and ``layout`` with the template's texts (``fixed``) and the element that holds its articles (``main``)."""
    counts = write_table(_token_counts(pages), f"{new_run_dir(pages.sparkSession, 'pages')}/tokens")
    whole = counts.groupBy("host", "token").agg(
        F.min("parent").alias("parent"), F.min("role").alias("role"), F.sum("pages").alias("pages"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    blocks = whole.where("role = 'block'").select("host", F.col("token").alias("parent"), F.col("pages").alias("block_pages"))
    texts = whole.where((F.col("role") == "text") & (F.col("pages") >= SEVERAL) & (F.col("low") != F.col("high")))
    fixed = texts.join(blocks, ["host", "parent"]).where("pages = block_pages").select(*[c for c in whole.columns if c != "parent" and c != "role"])
    known = whole.where("role NOT IN ('block', 'text')").select(*fixed.columns).unionByName(fixed)
    # All pages of a layout have all its tokens: a list no longer than a page.
    kept = ["token", "parent", "role", "pages", "opened", "closed", "length", "low", "high"]
    listed = counts.drop("pages", "low", "high").join(known, ["host", "token"]).groupBy("host", "layout").agg(F.collect_list(F.struct(*kept)).alias("tokens"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [deduce(tokens) for tokens in batch.column("tokens").to_pylist()]
            columns = [pa.array([f[k] for f in found], type=pa.list_(pa.int64())) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column("host"), batch.column("layout"), *columns], names=["host", "layout", "fixed", "main"])

    found = map_arrow(listed, run, "host string, layout long, fixed array<long>, main array<long>")
    return found.where("size(fixed) + size(main) > 0")


def main_text(page: str, fixed: frozenset, main: frozenset) -> str:
    """The text blocks of a page's article, joined by blank lines; ``fixed`` are the template's texts."""
    events = list(walk(page))
    named = any(kind == "open" and role == "main" for kind, _, role in events)
    framed = not named and any(kind == "open" and value in main for kind, value, _ in events)
    texts = {at: (text, heading or _hash(block, text) not in fixed) for at, block, text, heading in text_blocks(events)}
    # Of each block its text, whether that is the page's own, and the element around it.
    blocks: list[tuple[str, bool, int]] = []
    owning: set[int] = set()
    last = -1
    stack: list[tuple[bool, bool, int]] = [(not named and not framed, False, -1)]
    for at, (kind, value, role) in enumerate([*events, ("break", "", "")]):
        wanted, skipped, element = stack[-1]
        if at in texts and wanted and not skipped:
            text, own = texts[at]
            if own:
                last = len(blocks)
                owning.update(number for _, _, number in stack)
            blocks.append((text, own, element))
        if kind == "open":
            stack.append((wanted or role == "main" or value in main, skipped or role == "skip", at))
        elif kind == "close":
            stack.pop()
    kept = (text for at, (text, own, element) in enumerate(blocks) if own or last < 0 or (at < last and element in owning))
    return "\n\n".join(kept)


def extract(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` (the article, or empty) and ``n_chars`` of every page."""
    host, _ = host_and_path(F.col("url"))
    read = pages.select(F.col("page_id").alias("key"), "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))
    known = write_table(templates(read.drop("url")), f"{new_run_dir(pages.sparkSession, 'pages')}/templates")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("html", "fixed", "main")), strict=True)
            texts = [main_text(page, frozenset(fixed or ()), frozenset(main or ())) for page, fixed, main in rows]
            columns = [batch.column("key"), batch.column("url"), pa.array(texts, type=pa.string())]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([len(t) for t in texts], type=pa.int64())], names=["page_id", "url", "text", "n_chars"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            layouts = [layout_of(list(walk(page))) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(layouts, type=pa.int64())], names=[*batch.schema.names, "layout"])

    laid_out = map_arrow(read.withColumn("key", F.col("key").cast("long")), placed, "key long, url string, host string, html string, layout long")
    joined = laid_out.join(known, ["host", "layout"], "left").select("key", "url", "html", "fixed", "main")
    return map_arrow(joined, run, "page_id long, url string, text string, n_chars long")
