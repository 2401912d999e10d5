"""DataFrame operators; ``*.sql`` files here state some results independently in SQL."""

from pathlib import Path


def expected_sql(name: str) -> str:
    """The SQL (DuckDB dialect, over views named after the source tables) stating a result."""
    return (Path(__file__).parent / f"{name}.sql").read_text()


def expected_sql_names() -> list[str]:
    return sorted(p.stem for p in Path(__file__).parent.glob("*.sql"))
