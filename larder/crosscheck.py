"""Reference SQL for cross-checking query results with DuckDB.

Each package stores its statements in its `sql` folder, one SELECT per file. A statement may reference the
source tables and, by file name, any other statement. `early_<name>` is `<name>` over the source rows that
arrived before the cut-off of the two-run plans, and `restated_<name>` is `<name>` after a restatement.
"""

import re
from functools import cache
from pathlib import Path

_RELATION_PATTERN = re.compile(r"(?<!DISTINCT )\b(FROM|JOIN)\s+(\w+)")
_VARIANTS = ("early", "restated")


@cache
def load_statements() -> dict[str, str]:
    """Return the SQL text of every statement, keyed by name."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def build_expected_sql(name: str) -> str:
    """Return the named statement as a standalone query over the source tables."""
    return build_standalone_query(f"SELECT * FROM {name}")


def build_standalone_query(query: str) -> str:
    """Return `query` with its direct and transitive dependencies prepended as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for _, name in _RELATION_PATTERN.findall(sql):
            if name not in ctes and (definition := _resolve_definition(name)):
                collect_dependencies(definition)
                ctes[name] = definition

    collect_dependencies(query)
    cte_sql = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query}\n)" if ctes else query


def _resolve_definition(name: str) -> str | None:
    statements = load_statements()
    variant, _, base = name.partition("_")
    if name in statements or variant not in _VARIANTS or base not in statements:
        return statements.get(name)

    def rewrite_relation(match: re.Match) -> str:
        keyword, relation = match.groups()
        return (
            f"{keyword} {variant}_{relation}"
            if relation in statements or f"{variant}_{relation}" in statements
            else match[0]
        )

    return _RELATION_PATTERN.sub(rewrite_relation, statements[base])
