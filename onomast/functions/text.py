"""Column expressions that clean names, labels and weights.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation on the executors; no Python is evaluated per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as white space (str.isspace); Java's \s misses
# U+001C..U+001F, so the class is spelled out.
WHITESPACE = "\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A\\u2028\\u2029\\u202F\\u205F\\u3000"
_WS = f"[{WHITESPACE}]"
# The same characters as a literal set, for btrim.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# Dash look-alikes U+2010..U+2015; a run of them becomes one hyphen.
DASH_RUN = "[‐‑‒–—―]+"
# Apostrophe look-alikes, each replaced by an ASCII apostrophe:
# grave accent, acute accent, left and right single quotes, modifier apostrophe,
# modifier prime, modifier right half ring.
APOSTROPHES = "`´‘’ʼʹʾ"
# Double quotes that are deleted: ASCII and curly left and right.
DOUBLE_QUOTES = '"“”'

# A first word of nothing but these letters needs no cleaning: its key is its lower case.
PLAIN_WORD = "\\A[A-Za-zÀ-ÖØ-Þà-öø-ÿ]+"

# Label spellings and the class each maps to.
LABEL_SYNONYMS = {
    "m": "male",
    "male": "male",
    "man": "male",
    "boy": "male",
    "f": "female",
    "female": "female",
    "woman": "female",
    "girl": "female",
    "?": "both",
    "u": "both",
    "b": "both",
    "both": "both",
    "unknown": "both",
    "unisex": "both",
    "ambiguous": "both",
    "mixed": "both",
    "other": "both",
}

# Placeholder that shields dotless i from the upper/lower round trip
# (full case folding keeps it, while upper() would turn it into I).
_DOTLESS_I = "ı"
_DOTLESS_SHIELD = "﷐"

# Cherokee small letters fold to their capitals; the upper/lower round trip
# would leave them small, so they are translated back afterwards.
_CHEROKEE_SMALL = "".join(chr(c) for c in range(0xAB70, 0xABC0)) + "".join(chr(c) for c in range(0x13F8, 0x13FE))
_CHEROKEE_CAPITAL = "".join(chr(c) for c in range(0x13A0, 0x13F0)) + "".join(chr(c) for c in range(0x13F0, 0x13F6))


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def strip_chars(c: Column, chars: str) -> Column:
    """Remove leading and trailing characters from a small literal set."""
    return F.btrim(c, F.lit(chars))


def casefold(c: Column) -> Column:
    """Full Unicode case folding (Python's str.casefold) from native functions.

    ``upper`` applies full case mapping (so sharp s becomes SS) and ``lower``
    then maps back; final sigma and capital sharp s are patched by replace.
    The replace between the two calls also keeps the optimizer from folding
    lower(upper(x)) into lower(x).
    """
    shielded = F.replace(c, F.lit(_DOTLESS_I), F.lit(_DOTLESS_SHIELD))
    up = F.replace(F.upper(shielded), F.lit("ẞ"), F.lit("SS"))
    low = F.replace(F.lower(up), F.lit("ς"), F.lit("σ"))
    low = F.translate(low, _CHEROKEE_SMALL, _CHEROKEE_CAPITAL)
    return F.replace(low, F.lit(_DOTLESS_SHIELD), F.lit(_DOTLESS_I))


def _fold_punctuation(c: Column, underscore: str | None = None) -> Column:
    """Dash runs to one hyphen; apostrophe look-alikes to '; double quotes deleted.

    With ``underscore`` given, underscores are replaced by it in the same pass.
    """
    c = F.regexp_replace(c, DASH_RUN, "-")
    matching = APOSTROPHES + ("_" if underscore is not None else "") + DOUBLE_QUOTES
    replacing = "'" * len(APOSTROPHES) + (underscore or "")
    return F.translate(c, matching, replacing)


def _first_token(c: Column, first_token_only: bool) -> Column:
    if not first_token_only:
        return c
    return strip_chars(F.substring_index(c, " ", 1), " -'")


def _plain_or(name: Column, cleaned: Column, first_token_only: bool) -> Column:
    """The cleaned name; most names are plain letters and skip the cleaning."""
    plain = name.rlike(PLAIN_WORD + ("(?: |\\z)" if first_token_only else "\\z"))
    return F.when(plain, F.lower(F.substring_index(name, " ", 1))).otherwise(cleaned)


def normalize_ingest(name: Column, first_token_only: bool = True) -> Column:
    """Dictionary key of a raw name from a labelled file.

    Case fold, unify dashes and apostrophes, drop double quotes and decimal
    digits, turn underscores and white space into spaces, keep letters,
    numerals, spaces, hyphens and apostrophes, collapse spaces, strip
    space/hyphen/apostrophe from both ends and keep the first token.
    Null becomes the empty string.
    """
    c = strip_ws(casefold(F.coalesce(name, F.lit(""))))
    c = _fold_punctuation(c, underscore=" ")
    # Decimal digits, and anything that is not a letter, numeral, space, - or '.
    c = F.regexp_replace(c, f"\\p{{Nd}}|[^\\p{{L}}\\p{{N}}{WHITESPACE}'-]", "")
    c = F.regexp_replace(c, f"{_WS}+", " ")
    c = strip_chars(c, " -'")
    return _plain_or(name, _first_token(c, first_token_only), first_token_only)


def normalize_lookup(name: Column, first_token_only: bool = True) -> Column:
    """Lookup key of a name in a user table.

    As :func:`normalize_ingest`, except that everything but letters, spaces,
    hyphens and apostrophes is deleted: underscores, tabs and other white
    space vanish instead of splitting the name, and all numerals are removed.
    """
    c = casefold(strip_ws(F.coalesce(name, F.lit(""))))
    c = _fold_punctuation(c)
    c = F.regexp_replace(c, "[^\\p{L} '-]", "")
    c = strip_chars(c, " -'")
    c = F.regexp_replace(c, " +", " ")
    return _plain_or(name, _first_token(c, first_token_only), first_token_only)


# The synonyms as most files spell them, which need no cleaning.
_USUAL_SPELLINGS = {
    usual: label for word, label in LABEL_SYNONYMS.items() for usual in (word, word.upper(), word.capitalize())
}


def _synonym_map(spellings: dict[str, str]) -> Column:
    pairs = []
    for spelling, label in spellings.items():
        pairs += [F.lit(spelling), F.lit(label)]
    return F.create_map(*pairs)


def standardize_label(raw: Column) -> Column:
    """Map a free-text label to male, female, both, or null when unrecognised.

    The trimmed, case-folded text is looked up first; on a miss every
    character outside a-z and '?' is removed and the lookup is retried.
    """
    key = casefold(strip_ws(raw))
    synonyms = _synonym_map(LABEL_SYNONYMS)
    retry = F.regexp_replace(key, "[^a-z?]", "")
    usual = F.try_element_at(_synonym_map(_USUAL_SPELLINGS), raw)
    return F.coalesce(usual, F.try_element_at(synonyms, key), F.try_element_at(synonyms, retry))


# A plain decimal number: optional sign, digits with optional fraction or a
# fraction alone, optional exponent.
NUMBER_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"


def coerce_weight(raw: Column) -> Column:
    """Parse a weight; anything that is not a plain decimal number gives 1.0."""
    text = strip_ws(raw)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double")).otherwise(F.lit(1.0))


def split_name_list(text: Column) -> Column:
    """Array of the names in a pasted list, in order, without empty pieces.

    Newlines and semicolons count as commas; each piece is stripped of white
    space (carriage returns included).
    """
    unified = F.regexp_replace(text, "[\\n;]", ",")
    pieces = F.transform(F.split(unified, ","), lambda p: strip_ws(p))
    return F.filter(pieces, lambda p: p != F.lit(""))
