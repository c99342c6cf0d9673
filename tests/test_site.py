"""The briefing site: pages, their links, and versions that replace each other whole."""

import os

import pytest

from skytrack import runtime
from skytrack.plans import reports, site


def names(folder):
    return sorted(n for n in os.listdir(folder) if not n.startswith("."))


def read(folder, name):
    with open(os.path.join(folder, "pages", name), encoding="utf-8", newline="") as file:
        return file.read()


def test_every_briefing_gets_a_linked_page(spark, sample_dir, tmp_path):
    root = str(tmp_path)
    pages = {r.page: r for r in site.site_build(spark, sample_dir, root).collect()}
    index = {r.date: r for r in reports.briefing_index(spark, sample_dir).collect()}
    html = {r.file_name: r.html for r in reports.render_corpus(spark, sample_dir).collect()}
    assert len(pages) == len(index)
    for page, row in pages.items():
        assert page == f"{row.date}.html" and row.label == index[row.date].label and row.content == html[f"briefing_{row.date}.txt"]
        assert (row.older_page, row.newer_page) == tuple(d and f"{d}.html" for d in (index[row.date].prev_date, index[row.date].next_date))
    visited, page = [], next(r.page for r in pages.values() if r.position == 1)
    while page:
        visited.append(page)
        page = pages[page].older_page
    assert sorted(visited) == sorted(pages)
    version = runtime.current_version(spark, root)
    assert names(os.path.join(version, "pages")) == sorted([*pages, "index.html"])
    assert f"<h1>{len(pages)} briefings</h1>" in read(version, "index.html")
    assert pages[visited[0]].content in read(version, visited[0]) and f'href="{visited[1]}"' in read(version, visited[0])


def test_an_empty_archive_leaves_the_old_site(spark, sample_dir, tmp_path):
    root, empty = str(tmp_path / "site"), str(tmp_path / "data")
    site.site_build(spark, sample_dir, root)
    version = runtime.current_version(spark, root)
    spark.read.parquet(f"{sample_dir}/daily_reports.parquet").limit(0).write.parquet(f"{empty}/daily_reports.parquet")
    with pytest.raises(ValueError):
        site.site_build(spark, empty, root)
    assert runtime.current_version(spark, root) == version
    site.site_build(spark, sample_dir, root)
    assert runtime.current_version(spark, root) > version


def test_texts_are_stored_byte_for_byte(spark, tmp_path):
    folder = str(tmp_path)
    texts = {"a.txt": "one\ntwo\r\n\n", "b c.txt": "", "é.txt": "naïve x"}
    for extra in ("", "again"):
        rows = [(n, t + extra) for n, t in texts.items() if not extra or n == "a.txt"]
        runtime.store_texts(spark.createDataFrame(rows, "file_name string, text string"), folder)
    found = {n: open(os.path.join(folder, n), encoding="utf-8", newline="").read() for n in names(folder)}
    assert found == texts | {"a.txt": texts["a.txt"] + "again"}
