"""Reference implementations of the jobs in plain DuckDB SQL.

The queries live in the ``sql`` directories next to the jobs. They favour clarity over performance,
and the tests compare each job with its reference query. ``${name}`` includes another SQL file.
"""

from importlib.resources import files
from string import Template

_SQL_DIRS = ("plans/sql", "streaming/sql")


def load_sql_definition(name: str) -> str:
    """Load query ``name`` and expand its includes. It expects views named after the input tables."""
    candidates = (files("tarnwatch") / sql_dir / f"{name}.sql" for sql_dir in _SQL_DIRS)
    path = next((path for path in candidates if path.is_file()), None)
    if path is None:
        raise KeyError(name)
    template = Template(path.read_text(encoding="utf-8"))
    return template.substitute(
        {
            include: load_sql_definition(include)
            for include in template.get_identifiers()
        }
    )
