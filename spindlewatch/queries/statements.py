"""What the queries return, stated plainly in DuckDB's SQL. The tests compare the two.

`sql/<query>.sql` reads the tables by their names and ignores scale. `$name` in a statement
stands for the text of `sql/shared/<name>.sql`.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def list_sql_queries() -> list[str]:
    """The names of the queries that have a statement."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )


def load_sql(query_name: str) -> str:
    """The complete SQL for a query."""
    return expand_sql_fragments(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def expand_sql_fragments(text: str) -> str:
    """SQL text with its shared parts filled in."""

    def shared(match: re.Match) -> str:
        return expand_sql_fragments(
            (_SQL_DIR / "shared" / f"{match[1]}.sql")
            .read_text(encoding="utf-8")
            .strip()
        )

    return re.sub(r"\$(\w+)", shared, text)
