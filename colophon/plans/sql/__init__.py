"""What the queries return, stated plainly in DuckDB's SQL. The tests compare the two.

Each file is named after its query and may use the relations that ``_terms.sql`` defines.
"""

from importlib.resources import files

_TERMS = "_terms"


def names() -> list[str]:
    """The queries that have a statement."""
    found = (entry.name.rpartition(".") for entry in files(__name__).iterdir())
    return sorted(
        name for name, _, suffix in found if suffix == "sql" and name != _TERMS
    )


def build_statement(name: str) -> str:
    """One self-contained ``SELECT`` over views that are named like the tables."""
    return f"{_read_sql_file(_TERMS)}SELECT * FROM (\n{_read_sql_file(name)})"


def _read_sql_file(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
