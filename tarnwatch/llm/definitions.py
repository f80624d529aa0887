"""Reference implementations of selected corpus jobs in plain DuckDB SQL, used by the tests."""

from importlib.resources import files


def load_sql_definition(name: str) -> str:
    """Load the SQL for job ``name``. The query reads views named after the job's input tables."""
    return (files("tarnwatch.llm") / "sql" / f"{name}.sql").read_text(encoding="utf-8")
