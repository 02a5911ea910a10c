"""Reference SQL that defines each job's expected output for the tests. The queries are not optimised for scale.

``sql/<job>.sql`` uses the DuckDB dialect and reads views named after the input tables. A ``{{name}}`` placeholder
expands to ``sql/<name>.sql`` as a subquery. Steps shared by several jobs are in ``sql/steps/``.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__package__) / "sql"


def jobs_with_sql() -> list[str]:
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def expected_sql(name: str) -> str:
    template = _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{([\w/]+)\}\}", lambda match: f"(\n{expected_sql(match[1])})", template
    )
