"""Reference SQL for each query, used to validate its results on a second engine.

Definitions are DuckDB SQL over views named after the input tables. They live in the ``sql`` folder
next to the code that they describe. A ``-- uses: a, b`` line includes other definitions as named CTEs.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


class SqlDefinitions:
    """Registry of SQL definitions loaded from the library and any extra directories."""

    def __init__(self, *extra_dirs: Path):
        search_dirs = (Path(__file__).parent, *extra_dirs)
        self._texts = {
            file.stem: file.read_text("utf-8")
            for root in search_dirs
            for file in root.rglob("*.sql")
        }

    def __contains__(self, name: str) -> bool:
        return name in self._texts

    def statement(self, name: str) -> str:
        """Build a self-contained statement with the definition and its transitive dependencies as CTEs."""
        ctes = ",\n".join(
            f"{cte_name} AS (\n{self._texts[cte_name]})"
            for cte_name in self._with_prerequisites(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    def _with_prerequisites(self, name: str) -> list[str]:
        deps = [
            dep
            for line in _USES_PATTERN.findall(self._texts[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        cte_name
                        for dep in deps
                        for cte_name in self._with_prerequisites(dep)
                    ),
                    name,
                ]
            )
        )
