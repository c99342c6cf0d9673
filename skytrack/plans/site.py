"""The briefing site: a page per archived briefing and an index of all."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrack import runtime
from skytrack.functions.text import html_escape
from skytrack.operators.briefing import render_html
from skytrack.plans.workspace import Workspace
from skytrack.sources.archive import briefing_archive_scan
from skytrack.sources.store import store_root, subdir


def _html(title: Column, *body: Column) -> Column:
    head = F.concat(F.lit('<!DOCTYPE html>\n<html lang="en">\n<head><meta charset="utf-8"><title>'), title, F.lit("</title></head>\n<body>"))
    return F.concat_ws("\n", head, *body, F.lit("</body>\n</html>"))


def _link(page: Column, label: Column | str) -> Column:
    """A link to ``page``; null if there is none."""
    return F.concat(F.lit('<a href="'), page, F.lit('">'), label if isinstance(label, Column) else F.lit(label), F.lit("</a>"))


def site_pages(briefings: DataFrame) -> DataFrame:
    """One row per briefing page, with its place in the index (newest first) and its neighbours."""
    order = Window.orderBy(F.desc("date"))  # one short row per briefing date
    index = briefings.select("date", "summary").select(
        F.concat(F.date_format("date", "yyyy-MM-dd"), F.lit(".html")).alias("page"),
        "date",
        F.row_number().over(order).cast("int").alias("position"),
        F.date_format("date", "MMM d, yyyy").alias("label"),
        html_escape(F.col("summary")).alias("summary"),
    )
    index = index.withColumns({"older_page": F.lead("page").over(order), "newer_page": F.lag("page").over(order)})
    content = briefings.select("date", F.coalesce(render_html(F.col("text")), F.lit("")).alias("content"))
    return index.join(content, "date").select("page", "date", "position", "label", "summary", "content", "older_page", "newer_page")


def site_build(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Render the whole archive into a new version of the site and return its pages.

    The files of the version are the pages and ``index.html``. It becomes the
    current one when all of them are written. An archive without briefings
    stops the job and leaves the site as it is.
    """
    root = store_root(spark, "site", root)
    pages = runtime.materialize(site_pages(briefing_archive_scan(Workspace(spark, data_dir).t.daily_reports)), "site-pages")
    if pages.isEmpty():
        raise ValueError("the archive holds no briefings; the site stays as it is")
    navigation = F.concat(F.lit("<nav>"), F.concat_ws(" ", _link(F.col("older_page"), "older"), _link(F.lit("index.html"), "all"), _link(F.col("newer_page"), "newer")), F.lit("</nav>"))
    files = pages.select(F.col("page").alias("file_name"), _html(F.col("label"), navigation, F.col("content")).alias("text"))
    entry = F.concat(F.lit("<li>"), _link(F.col("page"), F.col("label")), F.lit(" "), F.col("summary"), F.lit("</li>"))
    listed = pages.agg(F.count(F.lit(1)).alias("n"), F.sort_array(F.collect_list(F.struct("position", entry.alias("entry")))).alias("entries"))
    heading = F.format_string("<h1>%s briefings</h1>\n<ul>", "n")
    index = _html(F.lit("Briefings"), heading, F.array_join(F.transform("entries", lambda e: e["entry"]), "\n"), F.lit("</ul>"))
    with runtime.new_version(spark, root) as version:
        runtime.store_texts(files.unionByName(listed.select(F.lit("index.html").alias("file_name"), index.alias("text"))), subdir(version, "pages"))
    return pages
