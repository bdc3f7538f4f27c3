"""DuckDB SQL reference implementations of the named queries, used to verify results in tests.

Each file in ``sql`` holds one statement, where ``{{name}}`` includes another file as a subquery.
Files in ``sql/rules`` read a relation defined by the including statement.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


@dataclass(frozen=True)
class SqlStatements:
    """SQL templates keyed by file stem."""

    texts: Mapping[str, str]

    @classmethod
    def load(cls, *extra_folders: Path) -> SqlStatements:
        """Load the bundled statements and those in ``extra_folders``."""
        paths = (
            path
            for folder in (SQL_FOLDER, *extra_folders)
            for path in folder.rglob("*.sql")
        )
        return cls({path.stem: path.read_text(encoding="utf-8") for path in paths})

    def standalone(self, name: str) -> str:
        """Recursively expand the includes in statement ``name`` so it reads only source tables."""
        return re.sub(
            r"\{\{(\w+)\}\}", lambda m: f"(\n{self.standalone(m[1])})", self.texts[name]
        )
