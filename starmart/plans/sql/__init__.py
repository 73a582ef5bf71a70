"""DuckDB statements that state what several jobs return.

Each ``<job>.sql`` file beside this module is written independently of the
Spark code, over views named after the stored tables and feeds, and is used by
the tests to check the jobs.
"""

from __future__ import annotations

from importlib import resources

# Jobs whose result must equal another job's: the streams end where the batch
# loads do.
SAME_RESULT_AS = {
}


def statement(name: str) -> str:
    """The DuckDB statement for job ``name``."""
    name = SAME_RESULT_AS.get(name, name)
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def all_statements() -> dict[str, str]:
    """Every available DuckDB statement by job name."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    for name, same in SAME_RESULT_AS.items():
        out[name] = out[same]
    return out
