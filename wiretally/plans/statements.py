"""Load the reference SQL for the plans, written in DuckDB's dialect over the dataset's tables.

The statements are written for clarity rather than speed. A `$name` placeholder expands to the
subquery in `sql/terms/name.sql`.
"""

from pathlib import Path
from string import Template

_SQL_FOLDER = Path(__file__).parent / "sql"


def load_statement(name: str, folder: Path = _SQL_FOLDER) -> str:
    """Load `<folder>/<name>.sql` and recursively expand its subquery placeholders."""
    template = Template((folder / f"{name}.sql").read_text(encoding="utf-8"))
    subqueries = {
        key: load_statement(key, _SQL_FOLDER / "terms")
        for key in template.get_identifiers()
    }
    return template.substitute({key: f"(\n{sql})" for key, sql in subqueries.items()})
