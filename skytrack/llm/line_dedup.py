"""Removal of lines that repeat earlier text, judged in windows of three lines.

A line ends at a line feed or at the end of a sentence, so that a passage is
found however its paragraphs are set. Every three consecutive lines of a
document form a window; windows overlap. A shorter document is one window.
A window that already occurs earlier, in a document with a smaller doc_id or
further up in the same document, marks its lines as covered. Covered lines are
removed. A line is therefore never lost because it alone is common: its
neighbours must repeat with it, or it must be a whole document both times.

Everything runs as DataFrame operations. Windows are compared by a 128-bit
hash; the first place of each repeated window comes from a pre-aggregated
minimum, so a window that fills the corpus costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrack.runtime import materialize

WINDOW = 3
ASCII_END = r"[.!?] ++(?!\n)"
SENTENCE_END = rf"{ASCII_END}|[。！？] *+(?!\n)"
LINE = rf"(?s).*?(?:\n|{SENTENCE_END}|\z)"
MARK = "\uffff"  # stands after each line while a text is cut; texts that hold it are matched line by line


def bare(line: Column) -> Column:
    """``line`` without the white space around it, as lines are compared."""
    return F.btrim(line, F.lit(" \t\r\n"))


def lines_of(text: Column) -> Column:
    """Lines of ``text`` that hold more than white space, each with the white space after it."""
    text = F.coalesce(text, F.lit(""))
    mark = lambda ends: F.regexp_replace(text, ends, "$0" + MARK)
    # Pure ASCII texts take the simpler expression, which is twice as fast.
    sentences = F.when(F.octet_length(text) == F.char_length(text), mark(ASCII_END)).otherwise(mark(SENTENCE_END))
    cut = F.split(F.replace(sentences, F.lit("\n"), F.lit("\n" + MARK)), MARK)
    matched = F.regexp_extract_all(text, F.lit(LINE), F.lit(0))
    return F.filter(F.when(F.contains(text, F.lit(MARK)), matched).otherwise(cut), lambda line: bare(line) != "")


def _window(bare_lines: Column) -> Column:
    return F.unhex(F.md5(F.array_join(bare_lines, "\n")))


def _uncovered(lines: Column, starts: Column) -> Column:
    """``lines`` without the windows that begin at the sorted one-based ``starts``."""

    def between(edges):
        def gap(edge, i):
            begin = edge + WINDOW
            return F.slice(lines, begin, F.greatest(F.get(edges, i + 1) - begin, F.lit(0)))

        return F.flatten(F.transform(F.slice(edges, 1, F.size(edges) - 1), gap))

    # transform() over a one-element array builds the edges once, not once per gap.
    return F.transform(F.array(F.concat(F.array(F.lit(1 - WINDOW)), starts, F.array(F.size(lines) + 1))), between)[0]


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated lines cut from ``text``, plus n_lines and n_removed.

    Lines are cut at line feeds and after sentences, and n_lines and n_removed
    count these. White space around lines is not compared. Blank lines are not
    counted, and a document that loses lines also loses its blank lines. All
    other texts stay as they are, byte for byte. A document of fewer than three
    lines goes if an earlier one has just the same lines; a null text has no
    lines and stays null. Rows with equal
    doc_id and equal place count as one occurrence, so repeated rows get equal
    results. A document whose lines all repeat ends with an empty text. Every
    column of the input is kept; n_lines and n_removed replace columns of
    those names.
    """
    place = F.sequence(F.lit(1), F.greatest(F.size("lines") - (WINDOW - 1), F.lit(1)))
    contents = F.transform(place, lambda i: _window(F.slice("lines", i, WINDOW)))
    windows = materialize(
        documents.select("doc_id", F.transform(lines_of(F.col("text")), bare).alias("lines")).select(
            "doc_id", F.posexplode(F.when(F.size("lines") > 0, contents)).alias("start", "window")
        ),
        "line-windows",
    ).withColumn("at", F.struct("doc_id", "start"))
    repeated = materialize(
        windows.groupBy("window").agg(F.min("at").alias("first"), F.max("at").alias("last")).where("first < last").select("window", "first"),
        "repeated-windows",
    )
    later = materialize(
        windows.join(repeated, "window")
        .where("at > first")
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct((F.col("start") + 1).alias("start"), "window")).alias("later")),
        "later-windows",
    )

    def cut(row_lines):
        # With repeated doc_ids, only windows that this very text holds count.
        held = F.filter("later", lambda w: _window(F.transform(F.slice(row_lines, w["start"], WINDOW), bare)) == w["window"])
        starts = F.array_sort(F.transform(held, lambda w: w["start"]))
        kept = F.transform(F.array(starts), lambda s: _uncovered(row_lines, s))[0]
        return F.struct(F.size(row_lines).alias("n_lines"), F.coalesce(kept, row_lines).alias("kept"))

    # The input's own columns travel in one struct, so their names cannot clash.
    rows = documents.select(F.struct("*").alias("row"))
    kept_columns = [F.col(f"row.`{c}`").alias(c) for c in documents.columns if c not in ("text", "n_lines", "n_removed")]
    removed = F.col("r.n_lines") - F.size("r.kept")
    text = F.when(removed > 0, F.rtrim(F.array_join("r.kept", ""), F.lit(" \r\n"))).otherwise(F.col("row.text"))
    return (
        rows.join(later, F.col("row.doc_id").eqNullSafe(F.col("doc_id")), "left")
        .select("row", F.transform(F.array(lines_of(F.col("row.text"))), cut)[0].alias("r"))
        .select(*kept_columns, text.alias("text"), F.col("r.n_lines").alias("n_lines"), removed.alias("n_removed"))
    )
