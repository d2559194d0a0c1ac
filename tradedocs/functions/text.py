"""Text primitives shared by every layout.

All of them are native Spark expressions, so they run inside the JVM and over
any number of documents without a Python round trip.  Patterns get the
``(?Ud)`` flags: ``U`` makes ``\\d``, ``\\s`` and ``\\w`` Unicode-aware and ``d``
makes ``\\n`` the only line terminator, so ``.`` matches ``\\r`` and CRLF text is
matched as decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FLAGS = "(?Ud)"

# A page footer such as "Page:1 / 2" that a PDF decoder leaves in the text.
PAGE_MARKER = r"Page:\d+\s/\s\d+"


def _java_quote(s: str) -> str:
    """Quote a literal for a Java regular expression."""
    return "\\Q" + s.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def strip(c: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (Python's ``str.strip``)."""
    return F.regexp_replace(c, r"(?U)\A\s+|\s+\z", "")


def unpage(c: Column) -> Column:
    """Replace each page marker with one space."""
    return F.regexp_replace(c, FLAGS + PAGE_MARKER, " ")


def squeeze(c: Column) -> Column:
    """Collapse runs of spaces; tabs and other whitespace are kept."""
    return F.regexp_replace(c, " +", " ")


def oneline(c: Column) -> Column:
    """Turn line feeds into spaces."""
    return F.replace(c, F.lit("\n"), F.lit(" "))


def normalize_whitespace(c: Column, keep_lines: bool = True) -> Column:
    """Optionally join lines, then collapse runs of spaces."""
    return squeeze(c if keep_lines else oneline(c))


def lines(c: Column) -> Column:
    """Split on line feeds, keeping empty and trailing lines."""
    return F.split(c, "\n", -1)


def upto(c: Column, sep: str) -> Column:
    """Text before the first ``sep``, or all of it when ``sep`` is absent."""
    return F.substring_index(c, sep, 1)


def commas(a: Column) -> Column:
    """Join a list of values the way the records store repeated fields."""
    return F.array_join(a, ", ")


def text_between(c: Column, a: str, b: str, sentinel: str = "*") -> Column:
    """Stripped text between the first two markers.

    Every ``a`` and then every ``b`` becomes ``sentinel``; the result is the
    piece after the first sentinel and before the second.  A sentinel already in
    the text counts as a marker, one marker alone runs to the end of the text,
    and only a text with no marker gives NULL.
    """
    marked = F.replace(F.replace(c, F.lit(a), F.lit(sentinel)), F.lit(b), F.lit(sentinel))
    return strip(F.get(F.split(marked, _java_quote(sentinel), 3), 1))


def rx(c: Column, pattern: str, group: int = 0) -> Column:
    """The first match of ``pattern`` (or one of its groups); NULL on a miss."""
    return F.nullif(F.regexp_extract(c, FLAGS + pattern, group), F.lit(""))


def rxall(c: Column, pattern: str, group: int = 0) -> Column:
    """Every match of ``pattern`` (or one of its groups) in document order."""
    return F.regexp_extract_all(c, F.lit(FLAGS + pattern), group)


def match_field(c: Column, pattern: str, n: int = 0, group: int = 0) -> Column:
    """The ``n``-th match (0-based) of ``pattern``; NULL when there are fewer."""
    if n == 0:
        return rx(c, pattern, group)
    return F.get(rxall(c, pattern, group), n)


def last_token(c: Column) -> Column:
    """The last whitespace-separated token (Python's ``s.split()[-1]``)."""
    return rx(c, r"(?<!\S)\S+(?=\s*\z)")


def glob_regex(glob: str, ignore_case: bool = True) -> str:
    """A full-match Java regex for a file-name glob where ``*`` is any run."""
    body = ".*".join(_java_quote(p) for p in glob.split("*"))
    return ("(?isu)" if ignore_case else "(?s)") + "^" + body + "$"


def document_name(path: Column) -> Column:
    """Last component of a path split on ``/`` or ``\\``."""
    return F.element_at(F.split(path, r"[\\/]", -1), -1)


def folder_name(path: Column) -> Column:
    """Second-last component of a path split on ``/`` or ``\\``."""
    parts = F.split(path, r"[\\/]", -1)
    return F.get(parts, F.size(parts) - 2)


def cover(c: Column) -> Column:
    """An insurance cover-note number: ``UIC`` followed by its reference."""
    return strip(rx(c, r"UIC[\w/(\s-]+[)0-9]\s"))


def money(c: Column) -> Column:
    """The first amount in one of the credit currencies, e.g. ``USD 990,``."""
    return rx(c, r"(?:USD|EUR|BDT|INR)\s*[\d.,]+")


def address(block: Column) -> Column:
    """Every line of a party block after the first, joined with no separator."""
    parts = lines(block)
    return strip(squeeze(F.array_join(F.slice(parts, 2, F.greatest(F.size(parts), F.lit(1))), "")))


def company(block: Column, pattern: str = ".+(?:LTD|LIMITED)") -> Column:
    """A company name cut after ``LTD``/``LIMITED`` when the block has one.

    The default pattern cannot cross a line, so the first line that has the
    word is searched from its start; the ``(?m)^`` anchor keeps a miss linear
    on long one-line texts without changing which match is found.
    """
    if pattern.startswith("(?s)"):
        return rx(block, "(?s)^" + pattern[4:])
    return rx(block, "(?m)^" + pattern)
