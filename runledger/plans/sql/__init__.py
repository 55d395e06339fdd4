"""Reference implementations of the queries in plain DuckDB SQL.

The statements favor obvious correctness over scalability. They read the input tables as views
and may reference each other by file name. DuckDB does not support GBK, so statements that read
log file text need a ``decode_gbk(BLOB) -> VARCHAR`` function registered on the connection.
"""

import re
from importlib.resources import files

_FOLDER = files(__name__)


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, including its dependencies as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _FOLDER.joinpath(f"{cte_name}.sql").read_text(encoding="utf-8")
        for dependency in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if (
                dependency not in ctes
                and _FOLDER.joinpath(f"{dependency}.sql").is_file()
            ):
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
