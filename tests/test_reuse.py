"""Materialized flights are reused for unchanged inputs and rebuilt when inputs change."""

import os
import shutil
import tempfile

import pyarrow.parquet as pq

from skytrack.plans.workspace import Workspace


def test_rebuilt_after_input_changes(spark, data_root):
    folder = tempfile.mkdtemp(prefix="inputs-")
    for name in ("contact_reports", "flight_log"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    first = Workspace(spark, folder).flights
    again = Workspace(spark, folder).flights
    assert first.inputFiles() == again.inputFiles()
    table = pq.read_table(os.path.join(folder, "contact_reports.parquet"))
    pq.write_table(table.slice(0, table.num_rows // 2), os.path.join(folder, "contact_reports.parquet"))
    changed = Workspace(spark, folder)
    assert changed.flights.inputFiles() != first.inputFiles()
    assert changed.flights.count() == changed.merged.count()
