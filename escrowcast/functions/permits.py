"""Cleaning of free-text construction permit numbers to digit keys.

Both rules run one left-to-right regex replacement over the text; at each
position the first alternative that matches is deleted.  The patterns use
Java's ``(?U)`` (Unicode classes: ``\\s``, ``\\d``, ``\\b`` cover all scripts)
and ``(?d)`` (only ``\\n`` ends a line) so that they behave like the Python
patterns the keys were defined with; ``\\z`` is the very end of the text.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import functions as F

# Letters deleted by the rules: basic Latin and Cyrillic А..я with Ё and ё.
LETTERS = "a-zA-Zа-яА-ЯёЁ"

# Alternatives of the account rule, in the order they are tried.
ACCOUNT_ALTERNATIVES = [
    r"\s",              # any white space
    r"-",               # hyphen
    f"[{LETTERS}]",     # a letter
    r"\(.*\)",          # '(' through the last ')' on the line
    r"/\d{1,3}\z",      # '/' and 1-3 digits at the very end
    r"\D",              # anything that is not a decimal digit
]

# Alternatives of the object rule: the account rule plus two tails that cut a
# note after a word: one of ( : ; , № and 5+ characters, or '"' and 7+.
OBJECT_ALTERNATIVES = ACCOUNT_ALTERNATIVES[:5] + [
    r"\b[(:;,№].{5,}",
    r"\b\".{7,}",
    r"\D",
]

# Looser passes first delete a prefix: 2-5 characters then a letter, ':', ';' or '"'.
PREFIX_ALTERNATIVE = rf"\A.{{2,5}}[{LETTERS}:;\"]"

_FLAGS = "(?Ud)"


def _pattern(alternatives: list[str], prefix: bool) -> str:
    alts = ([PREFIX_ALTERNATIVE] if prefix else []) + alternatives
    return _FLAGS + "|".join(alts)


ACCOUNT_PATTERN = _pattern(ACCOUNT_ALTERNATIVES, prefix=False)
OBJECT_PATTERN = _pattern(OBJECT_ALTERNATIVES, prefix=False)
ACCOUNT_PREFIX_PATTERN = _pattern(ACCOUNT_ALTERNATIVES, prefix=True)
OBJECT_PREFIX_PATTERN = _pattern(OBJECT_ALTERNATIVES, prefix=True)


def clean_account_number(col, prefix: bool = False):
    """Digit key of a permit number as typed by a bank (null stays null)."""
    return F.regexp_replace(col, ACCOUNT_PREFIX_PATTERN if prefix else ACCOUNT_PATTERN, "")


def clean_object_number(col, prefix: bool = False):
    """Digit key of a permit number as stored with a building object."""
    return F.regexp_replace(col, OBJECT_PREFIX_PATTERN if prefix else OBJECT_PATTERN, "")


# Decimal digits of all scripts but 0-9, and the digits 0-9 that they stand for.
_OTHER_DIGITS = [c for c in map(chr, range(128, 0x110000)) if unicodedata.category(c) == "Nd"]
OTHER_DIGITS = "".join(_OTHER_DIGITS)
THEIR_VALUES = "".join(str(unicodedata.decimal(c)) for c in _OTHER_DIGITS)


def plain_digits(col):
    """The text with digits of every script written as 0-9."""
    return F.translate(col, OTHER_DIGITS, THEIR_VALUES)


# ---- the same rules for DuckDB (RE2) in the SQL definitions -----------------
# RE2 has no Unicode \b.  Single-character deletions all reduce to "delete a
# non-digit", so a rule keeps exactly the decimal digits outside its
# multi-character spans; a "\b" before a note mark is written as a preceding
# word character taken into the match (and put back when it is a digit).
_RE2_WORD_TAIL = r'(?:\(.*\)|\(.{5,}|[:;,№].{5,}|".{7,})'
_RE2_TAILS = r"\(.*\)|/\p{Nd}{1,3}\z|\P{Nd}"
ACCOUNT_PATTERN_RE2 = _RE2_TAILS
OBJECT_PATTERN_RE2 = rf"(\p{{Nd}}){_RE2_WORD_TAIL}|[\pL\pN_]{_RE2_WORD_TAIL}|" + _RE2_TAILS
_RE2_PREFIX = rf'\A.{{2,5}}[{LETTERS}:;"]'
ACCOUNT_PREFIX_PATTERN_RE2 = _RE2_PREFIX + "|" + ACCOUNT_PATTERN_RE2
OBJECT_PREFIX_PATTERN_RE2 = _RE2_PREFIX + "|" + OBJECT_PATTERN_RE2


def sql_clean(expr: str, pattern_re2: str) -> str:
    """DuckDB expression applying one cleaning rule to the SQL expression ``expr``."""
    object_rule = pattern_re2 in (OBJECT_PATTERN_RE2, OBJECT_PREFIX_PATTERN_RE2)
    rewrite = r"'\1'" if object_rule else "''"
    return f"regexp_replace({expr}, '{pattern_re2}', {rewrite}, 'g')"
