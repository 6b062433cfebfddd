"""Reference SQL (DuckDB dialect) stating what some jobs return, used to test them.

Each ``<name>.sql`` beside the job code may include another one with ``@@other@@``.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_INCLUDE = re.compile(r"@@(\w+)@@")


@lru_cache(maxsize=None)
def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))
