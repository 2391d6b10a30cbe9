"""Plain-Python versions of the ingest rules, used as brute-force oracles on small tables."""

import math
import re
import unicodedata

# What a column of each role may be called, best first, and other words that only headers have.
ROLE_WORDS = {
    "name": "name first_name firstname given_name fullname full_name".split(),
    "label": "gender sex".split(),
    "weight": "count probability prob wgt nobs weight".split(),
}
HEADER_WORDS = {"code", "src", "langcode"}.union(*ROLE_WORDS.values())
SYNONYMS = {
    "male": ["m", "male", "man", "boy"],
    "female": ["f", "female", "woman", "girl"],
    "both": ["?", "u", "b", "both", "unknown", "unisex", "ambiguous", "mixed", "other"],
}
LOOKUP = {s: lab for lab, spellings in SYNONYMS.items() for s in spellings}
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def label_of(raw):
    if raw is None:
        return None
    key = raw.strip().casefold()
    return LOOKUP.get(key) or LOOKUP.get(re.sub(r"[^a-z?]", "", key))


def weight_of(raw):
    if raw is None:
        return 1.0
    text = raw.strip()
    return float(text) if NUMBER.fullmatch(text) else 1.0


DASHES, APOSTROPHES, DOUBLE_QUOTES = "‐‑‒–—―", "`´‘’ʼʹʾ", "\"“”"


def ingest_key(name):
    """Reads the name one character at a time and stops behind its first word."""
    key, before = "", ""
    for c in (name or "").casefold():
        run, before = before in DASHES and c in DASHES and before != "", c
        if run:
            continue
        if c in DASHES:
            c = "-"
        elif c in APOSTROPHES:
            c = "'"
        elif c == "_" or c.isspace():
            c = " "
        elif c in DOUBLE_QUOTES or unicodedata.category(c) == "Nd" or not (c.isalnum() or c in "-'"):
            continue
        if c == " " and key.strip("-'"):
            break
        if c != " ":
            key += c
        else:
            key = ""
    return key.strip("-'")


def layout(first_line):
    """Whether a file's first line is a header, and where its name, label and weight stand (None: nowhere)."""
    words = [re.sub(r'(?s)^"(.*)"$', r"\1", field.strip()).casefold() for field in first_line]
    if HEADER_WORDS.isdisjoint(words) and label_of("".join(words[1:2])):
        return False, {2: (0, 1, None), 3: (0, 1, 2), 4: (0, 1, 2)}.get(len(words), (None, None, None))
    ranked = [[(aliases.index(w), at) for at, w in enumerate(words) if w in aliases] for aliases in ROLE_WORDS.values()]
    return True, tuple(min(found)[1] if found else None for found in ranked)


def dictionary(files, rows):
    """files: names listed; rows: (file_name, line_no, fields). Returns {key: (m, f, b, bits)}."""
    scores = {}
    for file in files:
        lines = {number: list(fields) for name, number, fields in rows if name == file and fields}
        if not lines or not re.search(r"(?i)\.(csv|txt)$", file):
            continue
        width = len(lines[min(lines)])
        header, (name_at, label_at, weight_at) = layout(lines[min(lines)])
        if name_at is None or label_at is None:
            continue
        if header:
            del lines[min(lines)]
        for fields in lines.values():
            padded = fields + [None] * (width - len(fields))
            key, label = ingest_key(padded[name_at]), label_of(padded[label_at])
            weight = 1.0 if weight_at is None else weight_of(padded[weight_at])
            if len(fields) <= width and key and label and weight > 0:
                entry = scores.setdefault(key, {"male": 0.0, "female": 0.0, "both": 0.0, "bits": 0})
                entry[label] += weight
                entry["bits"] |= 2 if file.casefold().startswith("wgnd_") else 1
    return {key: tuple(entry.values()) for key, entry in scores.items()}


def resolve(m, f, b):
    """Each rule with its answer, most important first."""
    whole = m + f + b
    if whole <= 0:
        return "both", 0.0
    male, female, both = (x / whole for x in (m, f, b))
    rules = [
        (both >= 0.25, "both", both),
        (abs(male - female) <= 0.15, "both", 1.0 - abs(male - female)),
        (male >= female, "male", male),
        (True, "female", female),
    ]
    return next((label, min(1.0, max(0.0, sure))) for holds, label, sure in rules if holds)


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
