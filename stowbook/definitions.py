"""Reference SQL for job results, used as documentation and in tests."""

from __future__ import annotations

from importlib.resources import files

SHARED_CTES_FILE = "_terms.sql"


def sql_definitions() -> dict[str, str]:
    """Return a mapping from job name to a DuckDB query that produces the same rows as the job."""
    return {
        entry.name.removesuffix(".sql"): with_shared_ctes(
            entry.read_text(encoding="utf-8")
        )
        for package in ("stowbook.jobs", "stowbook.streaming")
        for entry in sorted(
            (files(package) / "sql").iterdir(), key=lambda entry: entry.name
        )
        if entry.name != SHARED_CTES_FILE
    }


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by all reference queries, such as ``copies``."""
    ctes = (files("stowbook.jobs") / "sql" / SHARED_CTES_FILE).read_text(
        encoding="utf-8"
    )
    return f"{ctes}SELECT * FROM (\n{query})"
