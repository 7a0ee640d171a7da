"""Reference DuckDB SQL defining each plan's expected result with default arguments.

The statements favour clear correctness over performance and share no code with the plans;
the tests compare their results. Every table must be registered as a view under its own name.
``$name`` in a statement expands to the common table expressions in ``shared/name.sql``.
"""

from importlib.resources import files
from importlib.resources.abc import Traversable
from string import Template


def get_sql_statements() -> dict[str, str]:
    """Return the reference SQL for every plan expressible in SQL, keyed by plan name."""
    sql_dir = files(__name__)
    shared_ctes = _texts(sql_dir / "shared")
    return {
        name: Template(sql).substitute(shared_ctes)
        for name, sql in _texts(sql_dir).items()
    }


def _texts(sql_dir: Traversable) -> dict[str, str]:
    sql_files = [entry for entry in sql_dir.iterdir() if entry.name.endswith(".sql")]
    sql_by_name = {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }
    return dict(sorted(sql_by_name.items()))
