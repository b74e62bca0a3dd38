"""Reference SQL for queries whose result plain SQL can state.

Each ``.sql`` file in the ``sql`` folder beside this module is a DuckDB query
over the raw tables registered as views under their own names; the file name
is the query it checks. Tests compare the Spark result with it.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("mentionkit") / "sql"
    out: dict[str, str] = {}
    if folder.is_dir():
        for item in sorted(folder.iterdir(), key=lambda p: p.name):
            if item.name.endswith(".sql"):
                out[item.name[: -len(".sql")]] = item.read_text(encoding="utf-8")
    return out
