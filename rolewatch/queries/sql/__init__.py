"""What the queries compute, stated a second time in plain DuckDB SQL. The tests compare the two.

Each file defines one relation and may read the input tables or the relations of other files.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from importlib.resources import files


@cache
def _load_definitions() -> dict[str, str]:
    sql_files = (
        file for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }


def names() -> list[str]:
    """The relations that have a file."""
    return sorted(_load_definitions())


def _get_dependencies(name: str) -> list[str]:
    read = re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_definitions()[name])
    return sorted(_load_definitions().keys() & set(read))


def build_statement(name: str) -> str:
    """One self-contained statement for the relation ``name`` over the input tables."""
    needed, unvisited = {}, [name]
    while unvisited:
        relation = unvisited.pop()
        needed[relation] = _get_dependencies(relation)
        unvisited += [each for each in needed[relation] if each not in needed]
    steps = (
        f"{each} AS (\n{_load_definitions()[each]})"
        for each in TopologicalSorter(needed).static_order()
    )
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"
