"""DataFrame operators of the listing jobs.

Reference SQL (DuckDB dialect) stating what some jobs return lives in
``.sql`` files beside the operator modules.  Each file computes one
job's result over the input tables registered as views under their
table names; tests compare the Spark job with it.
"""

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    """The text of ``<name>.sql`` in this folder."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
