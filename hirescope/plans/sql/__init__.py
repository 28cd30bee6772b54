"""Reference SQL for reports whose result SQL can state.

Each ``<report>.sql`` file reads the feed tables by name (``india_postings``,
``global_postings``, ``social_posts``, ``salary_requests``,
``category_requests``, ``stop_words``) and is written for DuckDB; the tests
run it against the same tables and compare it with the Spark report.  Where a file
has another report's name in double braces, that report's SQL is put in its place.
"""

from __future__ import annotations

import re
from importlib import resources


def load_sql(name: str) -> str:
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"(\n{load_sql(m[1])})", text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
