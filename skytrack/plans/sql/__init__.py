"""Reference SQL for DuckDB, stating what several queries return in a second formulation.

Each ``NAME.sql`` file is a complete query over views named after the
tables; ``{{other}}`` pulls in ``other.sql`` as a subquery. Tests run these
against the same tables and compare the results with the Spark queries.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).parent


def load(name: str) -> str:
    """The SQL of ``name.sql`` with every ``{{part}}`` replaced by that part's SQL."""
    text = (FOLDER / f"{name}.sql").read_text(encoding="utf-8")
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return re.sub(r"\{\{(\w+)\}\}", lambda m: load(m.group(1)), text)
