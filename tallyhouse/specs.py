"""Reference SQL that specifies the expected output of each job.

The queries live in ``sql`` folders next to the jobs. They are written for DuckDB and favor
simplicity over scalability, so that each job can be tested against an implementation with a
different engine and algorithm. A ``{{name}}`` placeholder refers to another query's result.
"""

import re
from pathlib import Path


def render_spec_sql(name: str) -> str:
    """Load ``<name>.sql`` and recursively inline the queries it references as subqueries."""
    (path,) = Path(__file__).parent.glob(f"**/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{render_spec_sql(match[1])})", template
    )
