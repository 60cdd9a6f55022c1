"""Reference DuckDB SQL for each job, stored in a `.sql` file next to the job's code.

The queries use the simplest joins and windows and are not optimized for scale. They document
what a job returns, and the tests compare the two. `$name` in a file expands to another file's
query as a subquery. The raw sources must be registered as views under their own names.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def stated_in_sql() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def plain_sql(name: str) -> str:
    """Render the named query as a self-contained statement with its dependencies inlined."""
    template = Template(stated_in_sql()[name].read_text(encoding="utf-8"))
    subqueries = {ref: f"(\n{plain_sql(ref)})" for ref in template.get_identifiers()}
    return template.substitute(subqueries)
