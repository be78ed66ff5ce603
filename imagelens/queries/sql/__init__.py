"""What the queries return, stated independently in DuckDB's SQL so that tests can compare the two.

Each file is named after its query. The files in `shared` define the derived tables that they build on.
"""

import re
from importlib import resources

_SQL_DIR = resources.files(__name__)


def names() -> list[str]:
    """The queries that have a statement."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name.endswith(".sql")
    )


def statement(name: str) -> str:
    """A query's statement over the input tables alone, with the files that it selects from put before it."""
    files = [*_SQL_DIR.iterdir(), *(_SQL_DIR / "shared").iterdir()]
    texts = {
        file.name.removesuffix(".sql"): file.read_text()
        for file in files
        if file.name.endswith(".sql")
    }
    needed: dict[str, str] = {}

    def include(table: str) -> None:
        for source in re.findall(r"\b(?:FROM|JOIN) (\w+)", texts[table]):
            if source in texts and source not in needed:
                include(source)
        needed[table] = texts[table]

    include(name)
    definitions = ",\n".join(f"{table} AS (\n{text})" for table, text in needed.items())
    return f"WITH {definitions}\nSELECT * FROM {name}"
