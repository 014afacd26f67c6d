"""Reference SQL for jobs whose result plain SQL can state.

Each ``<job>.sql`` file here is DuckDB SQL over the input tables, registered
as views under their table names; the tests compare each job with it.
"""

from __future__ import annotations

from importlib import resources


def statements() -> dict[str, str]:
    """Job name -> SQL of the expected result."""
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return dict(sorted(out.items()))
