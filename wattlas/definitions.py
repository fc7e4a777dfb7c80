"""The results of the jobs, stated a second time in DuckDB SQL.

Each ``sql/NAME.sql`` beside a job's module says plainly what the job returns, without regard for
scale, and the tests compare the two. A file may select from another one by its name. With a
comment ``-- Reads A as B.`` it runs the files that it builds on with A in the place of B.
"""

import re
from graphlib import TopologicalSorter
from pathlib import Path

SQL_FILES = {
    path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
}


def build_sql_definition(name: str) -> str:
    """Return one self-contained statement over the input tables for the definition ``name``."""
    texts = {step: path.read_text(encoding="utf-8") for step, path in SQL_FILES.items()}
    for source, replaced in re.findall(r"-- Reads (\w+) as (\w+)\.", texts[name]):
        texts[replaced] = f"SELECT * FROM {source}\n"

    sources, pending = {}, [name]
    while pending:
        step = pending.pop()
        tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", texts[step])
        sources[step] = [table for table in tables if table in texts]
        pending.extend(table for table in sources[step] if table not in sources)

    steps = [
        f"{step} AS (\n{texts[step]})"
        for step in TopologicalSorter(sources).static_order()
    ]
    return "WITH " + ",\n".join(steps) + f"\nSELECT * FROM {name}"
