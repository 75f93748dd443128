"""What each query returns, stated in DuckDB SQL over the input tables. Tests compare the two.

``<query>.sql`` states the query of that name. In any file, ``@name`` stands for the subquery or
constant in ``shared/<name>.sql``. The statements aim to be obviously right, not to scale.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def load_statements() -> dict[str, str]:
    """Each query's self-contained statement, by query name."""
    entries = sorted(_SQL_DIR.iterdir(), key=lambda entry: entry.name)
    return {
        entry.name.removesuffix(".sql"): _expand_subqueries(
            entry.read_text(encoding="utf-8")
        )
        for entry in entries
        if entry.name.endswith(".sql")
    }


def load_shared_subquery(name: str) -> str:
    """One of the subqueries that statements are built from."""
    return _expand_subqueries(
        (_SQL_DIR / "shared" / f"{name}.sql").read_text(encoding="utf-8")
    )


def _expand_subqueries(sql: str) -> str:
    return re.sub(
        r"@(\w+)", lambda match: f"(\n{load_shared_subquery(match.group(1))})", sql
    )
