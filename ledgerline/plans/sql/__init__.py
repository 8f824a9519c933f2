"""Reference SQL (DuckDB dialect) that states what a query returns.

Each file reads the stored tables as views under their own names and is used
by the test-suite to check the Spark plan's result.
"""

from __future__ import annotations

import re
from importlib import resources


_REF = re.compile(r"\{([a-z][a-z0-9_]*)\}")


def _raw(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load(name: str) -> str:
    """The SQL text of ``name`` with ``{other}`` replaced by that query's SQL."""
    text = _raw(name)
    return _REF.sub(lambda m: _strip(load(m.group(1))), text)


def _strip(sql: str) -> str:
    lines = [ln for ln in sql.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
