"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<job>.sql`` file reads the tables as views named after them; the tests
run it on DuckDB and compare with the job's output.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out
