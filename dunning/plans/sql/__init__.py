"""DuckDB reference SQL of the ready-made jobs, one file per query, at their default parameters.

Each file states in plain SQL what its job returns, so tests can compare the
Spark job with an independent engine over the same tables.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def reference_sql() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_HERE)):
        if name.endswith(".sql"):
            with open(os.path.join(_HERE, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
