"""Access to the DuckDB statements kept beside the jobs as ``.sql`` files.

Each statement restates what one job returns, over views named after the
tables, and is used to check the Spark job on small data.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def read_sql(relative_path: str) -> str:
    """The text of a ``.sql`` file under the package, such as ``operators/x.sql``."""
    return (_ROOT / relative_path).read_text(encoding="utf-8")
