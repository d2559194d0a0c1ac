"""Line-first cleaning of web text, in native column expressions.

Every line is judged by itself: symbol litter, menus, legal boilerplate, shouting
and lines without an end mark go.  Then a document that lost too much of its
text is rejected, along with those that fail the basic counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: space, and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Share of its words that a document must keep, and least words it must have.
LEAST_KEPT, LEAST_WORDS = 0.5, 50
#: Phrases of legal notes, menus and page furniture, one alternative each.
BOILERPLATE = (
    r"(?i)all rights reserved|licensed under|copyright (?:\(c\)|©)|privacy policy|terms of (?:use|service)"
    r"|cookie (?:policy|settings)|enable javascript|(?:sign|log) (?:in|up) (?:to|for)|share this (?:page|post)"
    r"|back to top|skip to (?:main )?content|lorem ipsum"
)
#: Two or more separators between entries, as in a menu or a row of links.
MENU = r"[|»›•·](?:[^|»›•·]*[|»›•·]){1}"
SEPARATOR = r"[|»›•·]"
#: Words of a line that one phrase, or one separator, can condemn; in a longer line it is a mention.
PHRASE_REACH, SEPARATOR_REACH = 20, 10
#: The end marks of prose: a stop, a colon or semicolon, a closing quote or bracket.
END_MARK = r"[.!?…:;,\"'”’»)\]。！？][\x20\x09-\x0D]*$"


def _words(text: Column) -> Column:
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def _filled(line: Column, pattern: str, reach: int) -> Column:
    """Whether a line has a match of ``pattern`` for every ``reach`` words at least."""
    return F.regexp_count(line, F.lit(pattern)) * reach >= F.size(_words(line))


def line_verdict(line: Column) -> Column:
    """The first rule that a line with words fails, or null if it stays."""
    size = F.length(line)
    litter = size - F.length(F.regexp_replace(line, SYMBOLS, ""))
    capitals = F.length(F.regexp_replace(line, r"[^\p{Lu}]+", ""))
    return (
        F.when(litter * 20 > size, "symbols")
        .when(line.rlike(MENU) & _filled(line, SEPARATOR, SEPARATOR_REACH), "menu")
        .when(line.rlike(BOILERPLATE) & _filled(line, BOILERPLATE, PHRASE_REACH), "boilerplate")
        .when((capitals * 2 > size) & (size > 20), "shouting")
        .when(~line.rlike(END_MARK) & (F.regexp_count(line, F.lit(SPACE)) < 3), "fragment")
    )


def clean_lines(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``clean_text`` (the lines that stay) and why the others went.

    New columns: ``clean_text``, ``line_faults`` (the rule that each removed line
    fails, in order), ``n_clean_words``.  Lines without words stay and judge nothing.
    A null text is empty, and so is its clean text.
    """
    lines = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: F.struct(x.alias("line"), line_verdict(x).alias("fault"))
    )
    kept = F.filter("_lines", lambda x: x["fault"].isNull())
    return (
        docs.withColumn("_lines", lines)
        .withColumn("clean_text", F.array_join(F.transform(kept, lambda x: x["line"]), "\n"))
        .withColumn("line_faults", F.filter(F.transform("_lines", lambda x: x["fault"]), lambda f: f.isNotNull()))
        .withColumn("n_clean_words", F.size(_words(F.col("clean_text"))).cast("long"))
        .drop("_lines")
    )


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that the array holds twice or more."""
    windows = F.when(
        F.size(words) >= 3,
        F.sort_array(
            F.transform(
                F.sequence(F.lit(0), F.size(words) - 3),
                lambda i: F.struct(
                    F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("window"), i.alias("at")
                ),
            )
        ),
    )
    return windows


def quality_rules(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with basic counts, the cleaned text and the verdict ``kept``.

    New columns: n_words, word_chars, n_symbols, n_dup_lines (lines equal to an earlier
    line), n_repeat_words (words in three-word windows found twice or more), base_failed,
    clean_text, line_faults, n_clean_words and kept.  A null text is empty and fails.
    """
    full = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(full, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    counted = (
        clean_lines(docs, text)
        .withColumn("_words", _words(full))
        .withColumn("_lines", lines)
        .withColumn("_windows", repeated_words(F.col("_words")))
        .withColumn(
            "_twice",
            F.sort_array(
                F.transform(
                    F.filter(
                        "_windows",
                        lambda x, i: (x["window"] == F.get(F.col("_windows"), i - 1)["window"])
                        | (x["window"] == F.get(F.col("_windows"), i + 1)["window"]),
                    ),
                    lambda x: x["at"],
                )
            ),
        )
    )
    covered = F.aggregate(
        F.transform("_twice", lambda at, i: F.least(F.lit(3), F.coalesce(F.get(F.col("_twice"), i + 1) - at, F.lit(3)))),
        F.lit(0).cast("long"),
        lambda a, b: a + b,
    )
    n = F.col("n_words")
    return (
        counted.withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.regexp_replace(full, SPACE, "")).cast("long"))
        .withColumn("n_symbols", (F.length(full) - F.length(F.regexp_replace(full, SYMBOLS, ""))).cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long")))
        .withColumn("base_failed", (n < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * n))
        .withColumn("kept", ~F.col("base_failed") & (F.col("n_clean_words") >= LEAST_KEPT * n))
        .drop("_words", "_lines", "_windows", "_twice")
    )
