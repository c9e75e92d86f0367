"""Reference implementations of the queries in DuckDB SQL, used to cross-check the Spark results.

Each is stored in ``sql/<query>.sql`` next to the query's module. They favour the simplest
formulation, even if it needs pairwise joins or global windows, and share no code with the Spark
plans. They expect the input tables as views and assume :data:`stallbook.config.DEFAULT_CONFIG`.

A file declares the shared CTEs it depends on with a line such as ``-- Uses: sales, managed``. These
are defined in ``plans/sql/terms``. ``prior_sales`` is the ``sales`` CTE run on the prior dump.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from stallbook.plans.marketplace import PRIOR_PREFIX

_CTE_DIR = Path(__file__).parent / "plans" / "sql" / "terms"
_USES_PATTERN = re.compile(r"^-- Uses: (.+)$", re.MULTILINE)
_PRIOR_DUMP_CTES = {
    t: f"SELECT * FROM {PRIOR_PREFIX}{t}" for t in ("order_lines", "products", "shops")
}


def build_crosscheck_sql(query_fn: Callable, *cte_dirs: Path) -> str | None:
    """Return the full reference SQL for a query function, or ``None`` if it has no SQL version."""
    path = Path(inspect.getfile(query_fn)).parent / "sql" / f"{query_fn.__name__}.sql"
    return prepend_ctes(path.read_text("utf-8"), *cte_dirs) if path.exists() else None


def prepend_ctes(sql: str, *cte_dirs: Path) -> str:
    """Prepend the CTEs that ``sql`` depends on, from the shared directory or ``cte_dirs``."""
    cte_paths = {
        path.stem: path
        for cte_dir in (_CTE_DIR, *cte_dirs)
        for path in cte_dir.glob("*.sql")
    }

    def resolve_ctes(statement: str) -> dict[str, str]:
        ctes = {}
        for name in (
            name
            for line in _USES_PATTERN.findall(statement)
            for name in line.split(", ")
        ):
            definition = cte_paths[name.removeprefix(PRIOR_PREFIX)].read_text("utf-8")
            if name.startswith(PRIOR_PREFIX):
                ctes[name] = with_tables(
                    definition, _PRIOR_DUMP_CTES | resolve_ctes(definition)
                )
            else:
                ctes |= {**resolve_ctes(definition), name: definition}
        return ctes

    return with_tables(sql, resolve_ctes(sql))


def with_tables(sql: str, tables: dict[str, str]) -> str:
    """Wrap ``sql`` in a ``WITH`` statement that defines each entry of ``tables`` as a CTE."""
    definitions = ",\n".join(
        f"{name} AS (\n{query}\n)" for name, query in tables.items()
    )
    return f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)" if tables else sql
