"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it describes and reads the topic dumps as
views named link_reports, link_polls, window_outputs, app_settings and
events. Shared building blocks (decoding, the events mapping) are files whose
names start with an underscore and are prepended as CTEs.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(__file__)


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as f:
        return f.read().strip().rstrip(";")


def _compose(body: str) -> str:
    """Resolves `-- uses: a, b` header lines into WITH clauses of shared parts."""
    first = body.splitlines()[0]
    if not first.startswith("-- uses:"):
        return body
    parts = [p.strip() for p in first[len("-- uses:"):].split(",") if p.strip()]
    ctes = ",\n".join(f"{p.lstrip('_')} AS (\n{_read(p)}\n)" for p in parts)
    rest = "\n".join(body.splitlines()[1:]).strip()
    if rest.upper().startswith("WITH "):
        return f"WITH {ctes},\n{rest[5:]}"
    return f"WITH {ctes}\n{rest}"


def oracle_queries() -> dict[str, str]:
    out = {}
    for fn in sorted(os.listdir(_HERE)):
        if fn.endswith(".sql") and not fn.startswith("_"):
            out[fn[:-4]] = _compose(_read(fn[:-4]))
    return out
