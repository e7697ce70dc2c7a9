"""SQL stating what a job returns, for checking the jobs against another engine.

Each ``<job>.sql`` file beside the job modules is DuckDB SQL over views named after
the stored tables (news_events, news_mentions, feed_lines, feed_manifest,
served_trends). Jobs whose result is an estimate, depends on zip decoding, or leaves
a choice open have no such SQL.
"""

from __future__ import annotations

from importlib import resources


def expected_sql(job: str) -> str:
    return resources.files("sectorwatch.plans").joinpath(f"{job}.sql").read_text()


def jobs_with_expected_sql() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files("sectorwatch.plans").iterdir()
                  if p.name.endswith(".sql"))
