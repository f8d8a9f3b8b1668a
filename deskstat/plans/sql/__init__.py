"""Reference SQL of the jobs, runnable on DuckDB over the same tables.

Each ``<job>.sql`` states what one job returns in plain SQL, with the tables
registered as views under their own names. Shared pieces are written once:
``{{report_rows}}`` expands to the common table expressions ``typed`` (the
staged rows typed) and ``rows`` (report rows: spam dropped, thread key and
area added), ``{{archived}}`` to the extraction's common table expressions,
``{{period_numbers}}`` to ``numbers``, the report numbers of each period whose
messages ``in_period`` has,
and ``{{turnaround:rel}}`` to a subquery over ``rel`` (which has
``first_sent`` and ``last_sent``) that adds ``elapsed_seconds``,
``business_days`` and ``turnaround_seconds``.
"""

from __future__ import annotations

import re
from importlib import resources

_SNIPPETS = ("report_rows", "archived", "period_numbers")


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _turnaround(rel: str) -> str:
    return _text("_turnaround").replace("__rel__", rel)


def expand(sql: str) -> str:
    """Expand the shared pieces in ``sql``."""
    for snippet in _SNIPPETS:
        mark = "{{" + snippet + "}}"
        if mark in sql:
            sql = sql.replace(mark, _text("_" + snippet))
    return re.sub(r"\{\{turnaround:(\w+)\}\}", lambda m: _turnaround(m.group(1)), sql)


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name`` with its shared pieces expanded."""
    return expand(_text(name))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
