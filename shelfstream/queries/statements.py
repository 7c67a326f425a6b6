"""Reference implementations of the queries in plain DuckDB SQL.

The statements favour clarity over speed: they replay the log recursively and compare all pairs,
so they are independent of the closed forms and optimizations they verify.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"

# Macros available in the SQL files as `@name(column)`.
_WHITESPACE_CHARS = r"\p{Z}\t-\r\x1c-\x1f\x{85}"
_SQL_MACROS = {
    "trim": f"regexp_replace(coalesce(?, ''), '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')",
    "words": f"regexp_extract_all(?, '[^{_WHITESPACE_CHARS}]+')",
    "compact": f"regexp_replace(?, '[-{_WHITESPACE_CHARS}]', '', 'g')",
    "int": "TRY_CAST(regexp_extract(?, '^[+-]{0,1}[0-9]+$') AS INTEGER)",
    "bigint": "TRY_CAST(regexp_extract(?, '^[+-]{0,1}[0-9]+$') AS BIGINT)",
    "date": "IF(? >= '0001', TRY_CAST(regexp_extract(?, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AS DATE), NULL)",
}


def load_statements() -> dict[str, str]:
    """Load the available reference SQL by query name. Statements read views named after the warehouse tables."""
    return {
        path.stem: expand_statement(path.read_text("utf-8"))
        for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def expand_statement(statement: str) -> str:
    """Prepend the `sql/shared` relations that the statement depends on as CTEs, and expand macros."""
    shared = {
        path.stem: path.read_text("utf-8")
        for path in (_SQL_DIR / "shared").glob("*.sql")
    }
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if name in shared and name not in ctes:
                collect_ctes(shared[name])
                ctes[name] = f"{name} AS MATERIALIZED (\n{shared[name]})"

    collect_ctes(statement)
    if ctes:
        statement = (
            "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
        )
    return re.sub(
        r"@(\w+)\(([\w.]+)\)",
        lambda match: _SQL_MACROS[match[1]].replace("?", match[2]),
        statement,
    )
