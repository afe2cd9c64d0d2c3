"""Reference DuckDB SQL for the plans, written against views named after the input tables.

The queries favor readability over speed, and the tests compare plan output against them. A
placeholder such as `${observations}` expands to the CTEs in the matching file under `shared/`.
"""

import re
from importlib.resources import files


def load_plan_sql(name: str) -> str:
    """Load the named plan's SQL and recursively expand its placeholders."""
    sql = files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_plan_sql(f"shared/{match[1]}").rstrip(), sql
    )
