"""Reference SQL of the jobs, for checking them against an independent engine.

Each job with a SQL statement of what it returns has a ``<job>.sql`` file
beside its code. Statements build on shared common table expressions: the
clean source (``sources/sql/clean_source.sql``) and the star
(``plans/sql/star.sql``). The SQL is written for DuckDB with the raw tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent
_FOLDERS = (_ROOT / "sources" / "sql", _ROOT / "plans" / "sql", _ROOT / "streaming" / "sql")
_PRELUDE = ("clean_source", "star")


def _read(name: str) -> str:
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(name)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    names = set()
    for folder in _FOLDERS:
        names.update(p.stem for p in folder.glob("*.sql"))
    return sorted(names - set(_PRELUDE))


def reference_sql(name: str) -> str:
    """Full statement for job ``name``: the shared CTEs, then the job's own text.

    A job's file either starts with its final SELECT or with ``,`` and more
    CTEs of its own.
    """
    return with_prelude(_read(name))


def with_prelude(text: str) -> str:
    """A statement over the clean source and star CTEs followed by ``text``."""
    body = _strip_comments(text).strip()
    prelude = ",\n".join(_strip_comments(_read(p)).strip() for p in _PRELUDE)
    return f"WITH {prelude}\n{body}"
