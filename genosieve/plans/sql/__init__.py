"""DuckDB SQL reference implementations of the plans, querying views named after the tables.

The statements are written for clarity, not for scale, and share no code with the Spark jobs; the tests compare
their results. `{{name}}` expands to the contents of `name.sql` or `parts/name.sql`: a subquery or a column list.
"""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the named SQL statement and expand its placeholders."""
    plan_path = files(__name__) / f"{name}.sql"
    fragment_path = files(__name__) / "parts" / f"{name}.sql"
    return render_template(
        (plan_path if plan_path.is_file() else fragment_path).read_text(
            encoding="utf-8"
        )
    )


def render_template(template: str) -> str:
    """Expand `{{name}}` to the named SQL and `AS_TEXT(column)` to an expression formatting a list like "[6, null]"."""
    as_text_sql = r"('[' || array_to_string(list_transform(\1, lambda e: coalesce(e::VARCHAR, 'null')), ', ') || ']')"
    template = re.sub(r"AS_TEXT\((\w+)\)", as_text_sql, template)
    return re.sub(r"\{\{(\w+)\}\}", lambda match: _render_fragment(match[1]), template)


def _render_fragment(name: str) -> str:
    return (
        load_statement(name)
        if name.endswith("_columns")
        else f"(\n{load_statement(name)})"
    )
