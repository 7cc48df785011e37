"""Reference SQL of the jobs, for checking them on another engine.

Each ``sql/<job>.sql`` states what a job returns as plain SQL over the three
exports (``p1_log``, ``p2_additions``, ``p2_orders``), written row by row with
window functions rather than the pre-aggregating plan the Spark jobs use. Its
first line names the shared common table expressions it needs, e.g.
``-- uses: _p2_rules _p2_clean``; ``reference_sql`` prepends them.
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


@lru_cache(maxsize=None)
def reference_sql(job: str) -> str:
    """The complete reference SQL statement of ``job``."""
    text = (SQL_DIR / f"{job}.sql").read_text()
    first, _, rest = text.partition("\n")
    uses: list[str] = []
    if first.startswith("-- uses:"):
        uses = first[len("-- uses:"):].split()
        text = rest
    body = _strip_comments(text)
    if not uses:
        return body
    ctes = ",\n".join(_strip_comments((SQL_DIR / f"{u}.sql").read_text()) for u in uses)
    if body.upper().startswith("WITH "):
        return "WITH " + ctes + ",\n" + body[5:]
    return "WITH " + ctes + "\n" + body


def reference_jobs() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
