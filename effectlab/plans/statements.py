"""SQL statements of what the reports return, one ``sql/<report>.sql`` file per report.

They are written for DuckDB over the source tables registered as views under their own
names, and serve as an independent statement of each report for tests. Statements may start
with shared definitions from ``sql/_common.sql``, included by a ``-- include: name`` line.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _expand(text: str) -> str:
    out = []
    for line in text.splitlines():
        if line.startswith("-- include: "):
            out.append(_expand((SQL_DIR / f"{line.split(':', 1)[1].strip()}.sql").read_text()))
        else:
            out.append(line)
    return "\n".join(out)


def report_statements() -> dict[str, str]:
    """Report name to SQL text."""
    return {p.stem: _expand(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))
            if not p.stem.startswith("_")}
