"""Reference SQL statements defining the expected query results under the default settings.

Each package stores its statements in an `sql` folder, one file per query, in the DuckDB dialect. They favour
readability over performance, and the tests validate the Spark queries against them. Within a file:

- `$as_of`, `$today` and `$cutoff` are placeholders derived from the run time,
- a first line of `-- uses: a, b` includes the statements `a` and `b` as CTEs, and
- `{a at 2024-01-30 06:00}` expands to a subquery that evaluates statement `a` as of the given time.
"""

from __future__ import annotations

import re
from datetime import datetime
from pathlib import Path
from string import Template

from intakeboard.settings import DEFAULT_SETTINGS, Settings

_USES_PATTERN = re.compile(r"\A-- uses: (.*)")
_RUN_REFERENCE_PATTERN = re.compile(r"\{(\w+) at ([^}]+)\}")


class Statements:
    """SQL statements loaded from the library and any extra folders, to run on views named after the source tables."""

    def __init__(self, *extra_folders: Path):
        folders = [*Path(__file__).parent.glob("*/sql"), *extra_folders]
        self._texts = {
            file.stem: file.read_text("utf-8")
            for folder in folders
            for file in folder.glob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def __getitem__(self, name: str) -> str:
        return self.at(name, DEFAULT_SETTINGS.as_of)

    def at(self, name: str, as_of: datetime) -> str:
        settings = Settings(as_of=as_of)
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in dict.fromkeys(self._parts(name))
        )
        sql = Template(f"WITH {ctes}\nSELECT * FROM {name}").safe_substitute(
            as_of=f"TIMESTAMP '{settings.as_of}'",
            today=f"DATE '{settings.today}'",
            cutoff=f"TIMESTAMP '{settings.cutoff()}'",
        )
        return _RUN_REFERENCE_PATTERN.sub(
            lambda match: f"({self.at(match[1], datetime.fromisoformat(match[2]))})",
            sql,
        )

    def _parts(self, name: str) -> list[str]:
        uses_match = _USES_PATTERN.match(self._texts[name])
        dependencies = uses_match[1].split(", ") if uses_match else []
        return [
            *(
                cte_name
                for dependency in dependencies
                for cte_name in self._parts(dependency)
            ),
            name,
        ]
