"""DuckDB SQL that states what some queries return, used to test the Spark jobs.

Each ``<query>.sql`` file holds the final SELECT of one query; ``_views.sql``
holds the common table expressions they share (chosen responses, staged
results, de-duplicated bars, price requests and their window bars), written
independently of the Spark code.  :func:`oracle_queries` joins the two into
one statement per query, to run over the landed tables registered as views
under their own names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def shared_views() -> str:
    """The ``WITH`` clause the statements share."""
    return (_HERE / "_views.sql").read_text()


def oracle_query(name: str) -> str:
    """The complete DuckDB statement of one query."""
    return f"{shared_views()}\n{(_HERE / f'{name}.sql').read_text()}"


def oracle_queries() -> dict[str, str]:
    """Every query that has SQL, by name."""
    return {p.stem: oracle_query(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
