"""Named jobs and queries built from the operators.

Each public query takes ``(spark, root)``, where ``root`` is the folder of
landed tables, and returns a ``DataFrame``. Reference SQL for checking a query
sits beside its module as ``<query>.sql`` (DuckDB dialect, over the landed
tables registered as views); :func:`reference_sql` assembles it with the
shared Silver and feed definitions it builds on.
"""

from __future__ import annotations

import re
from importlib import resources

_SQL_PACKAGE = "leadlake.plans"
_REF = re.compile(r"\{\{(\w+)\}\}")


def _raw_sql(name: str) -> str:
    return resources.files(_SQL_PACKAGE).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def has_reference_sql(name: str) -> bool:
    return resources.files(_SQL_PACKAGE).joinpath(f"{name}.sql").is_file()


def reference_sql(name: str) -> str:
    """The DuckDB SQL of ``name`` with every ``{{other}}`` it uses as a CTE.

    A query file refers to another query's result as ``{{other}}``; the
    referenced queries become ``WITH`` clauses, dependencies first.
    """
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _REF.findall(_raw_sql(n)):
            visit(dep)
        order.append(n)

    visit(name)
    def body(n: str) -> str:
        text = "\n".join(ln for ln in _raw_sql(n).splitlines()
                         if not ln.lstrip().startswith("--"))
        return _REF.sub(lambda m: m.group(1) + "_q", text.strip().rstrip(";"))

    ctes = [f"{n}_q AS (\n{body(n)}\n)" for n in order[:-1]]
    main = body(name)
    if not ctes:
        return main
    if re.match(r"(?is)^\s*with\s", main):
        return "WITH " + ",\n".join(ctes) + ",\n" + re.sub(r"(?is)^\s*with\s", "", main, count=1)
    return "WITH " + ",\n".join(ctes) + "\n" + main
