"""Reference implementations of the jobs in plain DuckDB SQL.

The ``.sql`` files next to the jobs share no code with them, and the tests compare their results. Each file
is named after what it computes, and may select from the input tables or from any other file by name.
"""

import re
from pathlib import Path


def load_sql_statements(*extra_folders: Path) -> dict[str, str]:
    """Return one statement per SQL file, keyed by name, with its dependencies included as CTEs."""
    folders = (Path(__file__).parent, *extra_folders)
    queries = {
        path.stem: path.read_text("utf-8")
        for folder in folders
        for path in sorted(folder.rglob("*.sql"))
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for dep in re.findall(r"\b(?:FROM|JOIN) (\w+)", queries[name])
            if dep in queries
        ]
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS MATERIALIZED (\n{queries[cte]})"
            for cte in resolve_dependencies(name)
        )
        return (
            f"WITH {ctes}\nSELECT * FROM (\n{queries[name]})" if ctes else queries[name]
        )

    return {name: build_statement(name) for name in queries}
