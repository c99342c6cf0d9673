"""Column expressions for text: stripping, line splitting and HTML escaping.

They follow Python's string semantics, which the briefing texts were
written against, but run as built-in JVM expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() and str.isspace() treat as white space.
WHITESPACE = r"[\t\n\x0B\f\r\x1C-\x1F \x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000]"
_WHITE_CHARACTERS = "".join(c for c in map(chr, range(0x3001)) if c.isspace())

# The line boundaries of Python's str.splitlines(): \r\n first, then single characters.
LINE_BREAK = r"\r\n|[\n\x0B\f\r\x1C\x1D\x1E\x85\u2028\u2029]"


def strip(c: Column) -> Column:
    """Remove surrounding white space, Unicode included; null stays null.

    Trimming looks at a text's ends only; a pattern would be tried at every character.
    """
    return F.btrim(c, F.lit(_WHITE_CHARACTERS))


def lines(c: Column) -> Column:
    """Split a text into its lines at every Python line boundary."""
    return F.split(c, LINE_BREAK)


def stripped_lines(c: Column) -> Column:
    return F.transform(lines(c), strip)


def non_blank_lines(c: Column) -> Column:
    return F.filter(stripped_lines(c), lambda s: s != "")


def html_escape(c: Column) -> Column:
    """Escape ``& < > " '`` the way HTML attribute-safe escaping does."""
    out = F.replace(c, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def unbold(c: Column) -> Column:
    """Replace each shortest ``**x**`` (x non-empty) by x."""
    return F.regexp_replace(c, r"\*\*(.+?)\*\*", "$1")


def inline_markup(c: Column) -> Column:
    """Escape, then bold, then italic, as the briefing renderer does inline."""
    out = html_escape(c)
    out = F.regexp_replace(out, r"\*\*(.+?)\*\*", "<strong>$1</strong>")
    return F.regexp_replace(out, r"\*(.+?)\*", "<em>$1</em>")


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)
