"""DuckDB SQL reference implementations over the tables in a data directory, one file per plan.

They are written for clarity rather than speed and share no logic with the Spark code. An
``-- include: name`` directive expands to the common table expressions in ``_name.sql``.
"""

import re
from importlib.resources import files


def load_statements() -> dict[str, str]:
    """Load all SQL statements, keyed by plan name."""
    file_names = sorted(entry.name for entry in files(__name__).iterdir())
    plan_names = (
        name.removesuffix(".sql")
        for name in file_names
        if re.fullmatch(r"[a-z]\w*\.sql", name)
    )
    return {plan_name: _read_sql(plan_name) for plan_name in plan_names}


def _read_sql(name: str) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"-- include: (\w+)", lambda match: _read_sql(f"_{match[1]}"), sql)
