"""Reference implementations of the jobs in DuckDB SQL over the raw tables. Tests compare job output against them.

The queries favour clarity over speed, so they independently verify the operators' optimisations. In a SQL file,
`$as_of` is the batch date, and a `-- uses: a, b = c @ 2020-08-14` directive includes other queries as CTEs: `a` for
the same batch date, and `c` for the given date under the alias `b`.
"""

import re
from datetime import date
from importlib import resources

from folioscope.jobs.support import BATCH_DATE


def names() -> set[str]:
    """Return the names of the available reference queries."""
    file_names = (file.name for file in resources.files(__name__).iterdir())
    return {name.removesuffix(".sql") for name in file_names if name.endswith(".sql")}


def build_statement(name: str, as_of: date = BATCH_DATE) -> str:
    """Build a self-contained SQL statement for the named query, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _add_cte(ctes, name, as_of)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{body}\n)" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _add_cte(ctes: dict[str, str], name: str, as_of: date) -> None:
    sql = (resources.files(__name__) / f"{name}.sql").read_text(encoding="utf-8")
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            if alias_match := re.fullmatch(r"(\w+) = (\w+) @ (.+)", dependency):
                ctes[alias_match[1]] = build_statement(
                    alias_match[2], date.fromisoformat(alias_match[3])
                )
            elif dependency not in ctes:
                _add_cte(ctes, dependency, as_of)
    ctes[name] = sql.replace("$as_of", f"DATE '{as_of}'").strip()
