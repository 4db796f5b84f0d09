"""The queries stated a second time, in plain SQL for DuckDB, to test them against.

``sql/NAME.sql`` states the query of that name. A first line ``-- with: a, b`` makes the common
table expressions ``sql/common/a.sql`` and ``sql/common/b.sql`` available to it.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_HEADER = "-- with:"


def all_statements() -> dict[str, str]:
    """The statement of every query that has one, over views named after the archived tables."""
    return {
        path.stem: _build_statement(path) for path in sorted(_SQL_DIR.glob("*.sql"))
    }


def cte_statement(name: str) -> str:
    """A common table expression by itself, for checking a query whose result is partly open."""
    return _build_statement(_SQL_DIR / "common" / f"{name}.sql")


def _build_statement(path: Path) -> str:
    common: dict[str, str] = {}
    body = _read(path, common)
    tables = [
        f"{table} AS (\n{text})" for table, text in {**common, "result": body}.items()
    ]
    return "WITH " + ",\n".join(tables) + "\nSELECT * FROM result"


def _read(path: Path, common: dict[str, str]) -> str:
    """The text of a file, after adding what it needs to ``common`` in order of dependency."""
    text = path.read_text(encoding="utf-8")
    if text.startswith(_HEADER):
        names, _, text = text.removeprefix(_HEADER).partition("\n")
        for name in map(str.strip, names.split(",")):
            if name not in common:
                common[name] = _read(_SQL_DIR / "common" / f"{name}.sql", common)
    return text
