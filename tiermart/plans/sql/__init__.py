"""DuckDB SQL stating what the queries return, for checking them.

Each file is plain SQL over the source tables registered as views under
their names (``order_feed``, ``customer_feed``, ...), written independently
of the Spark code and named for what it computes.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The SQL text of ``<name>.sql``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )
