"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

Each template lives in the ``sql`` folder of the package whose result it describes, and favours
clear correctness over speed. In a template, ``${name}`` refers to another template's result, and
``${name:rows}`` refers to that result with ``rows`` substituted for its ``${input}``.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_PLACEHOLDER_PATTERN = re.compile(r"\$\{([a-z_:]+)\}")


def names() -> set[str]:
    """Return the names of all SQL templates."""
    return set(_load_sql_templates())


def build_statement(name: str) -> str:
    """Build a complete SQL statement for a template, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def resolve_reference(reference: str) -> str:
        template_name, _, input_name = reference.partition(":")
        alias = reference.replace(":", "_of_")
        if template_name in _load_sql_templates() and alias not in ctes:
            sql = _load_sql_templates()[template_name].replace(
                "input}", input_name + "}"
            )
            ctes[alias] = _PLACEHOLDER_PATTERN.sub(
                lambda match: resolve_reference(match[1]), sql
            )
        return alias

    final_alias = resolve_reference(name)
    cte_sql = ",\n".join(
        f"{alias} AS MATERIALIZED (\n{sql})" for alias, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM {final_alias}"


@cache
def _load_sql_templates() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
