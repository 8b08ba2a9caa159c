"""Text predicates and normalisation, as JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed from campaign ids and treated as blank: space, tab,
# line feed, carriage return, form feed and vertical tab.
WHITESPACE_CLASS = r"[ \t\n\r\f\x0B]"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space; inner spaces and case are kept."""
    return F.regexp_replace(c, rf"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")


def is_blank(c: Column) -> Column:
    """True for '' or text made only of white space; null stays null."""
    return c.rlike(rf"^{WHITESPACE_CLASS}*$")


def blank_to_null(c: Column) -> Column:
    """Null for blank text, the value itself otherwise."""
    return F.when(~is_blank(c), c)


def is_in(c: Column, values) -> Column:
    """Exact membership that is false, not null, for a null value."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def contains_any_literal(c: Column, needles, ignore_case: bool = True) -> Column:
    """True when the text contains any needle as a literal substring.

    Needles are literals: ``%`` and ``_`` match only themselves. A null text
    never matches.
    """
    if not needles:
        return F.lit(False)
    hay = F.lower(c) if ignore_case else c
    conds = [hay.contains(F.lit(n.lower() if ignore_case else n)) for n in needles]
    out = conds[0]
    for cond in conds[1:]:
        out = out | cond
    return F.coalesce(out, F.lit(False))


# An e-mail-like token: local part and domain of letters, digits, '.', '_',
# '%', '+' or '-', then a dot and a top-level domain of two or more letters.
EMAIL_LIKE = r"(?i)[a-z0-9._%+\-]+@[a-z0-9._%+\-]+\.[a-z]{2,}"

# A phone-like value: only digits, spaces, '+', '-', '(' and ')'.
PHONE_CHARS = r"^[0-9 +\-()]+\z"


def email_like(c: Column) -> Column:
    """Whether the value, trimmed of spaces, contains an e-mail address.

    A plain search for '@' comes first, so the regular expression only
    runs on the few values that can match.
    """
    return F.coalesce(c.contains("@") & F.trim(c).rlike(EMAIL_LIKE), F.lit(False))


def phone_like(c: Column) -> Column:
    """Whether the value has at least 7 digits and only phone characters."""
    digits = F.length(F.regexp_replace(c, "[^0-9]", ""))
    return F.coalesce(c.rlike(PHONE_CHARS) & (digits >= 7), F.lit(False))


def distinct_key(c: Column) -> Column:
    """A compact stand-in for text in distinct counts: its SHA-256 digest.

    Distinct steps shuffle their values; free text of many kilobytes then
    travels as 64 characters. Two texts share a key only if they are equal
    or their digests collide.
    """
    return F.sha2(c, 256)
