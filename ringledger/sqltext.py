"""Render the DuckDB reference queries used to cross-check job results.

Each ``.sql`` file is stored next to its job and reads the raw inputs as tables. In a template,
``{{other}}`` references ``other.sql`` as a CTE, and ``{{other(x)}}`` inlines the expression in
``other.sql`` with ``x`` substituted for ``$1``.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_EXPRESSION_PLACEHOLDER = re.compile(r"\{\{(\w+)\((.*?)\)\}\}")
_RELATION_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def render_sql(name: str, extra_dir: Path | None = None) -> str:
    """Render ``<name>.sql`` from the package or ``extra_dir`` as a self-contained statement."""
    search_dirs = filter(None, (_PACKAGE_DIR, extra_dir))
    files = {
        path.stem: path for folder in search_dirs for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def read_sql(stem: str) -> str:
        return files[stem].read_text(encoding="utf-8").strip()

    def add_cte(stem: str) -> str:
        if stem not in ctes:
            sql = _EXPRESSION_PLACEHOLDER.sub(
                lambda match: read_sql(match[1]).replace("$1", match[2]), read_sql(stem)
            )
            ctes[stem] = _RELATION_PLACEHOLDER.sub(lambda match: add_cte(match[1]), sql)
        return stem

    add_cte(name)
    definitions = ",\n".join(f"{stem} AS (\n{sql}\n)" for stem, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
