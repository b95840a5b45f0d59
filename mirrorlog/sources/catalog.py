"""The catalog of declared table definitions.

``table_defs`` holds one row per declared column: server, database, schema,
table, column name, 1-based ordinal, declared type, and whether the column is
a key, nullable or unique. It is metadata of fixed, small size (a few rows
per column of each captured table), so turning it into ``TableSpec`` objects
on the driver is bounded by the schema, never by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlog.functions.spec import ColumnSpec, TableSpec


def table_specs(defs: DataFrame) -> dict[tuple[str, str, str], TableSpec]:
    """Specs keyed by lower-cased (database, schema, table)."""
    rows = (
        defs.select(
            "server", "database_name", "schema_name", "table_name", "column_name",
            "ordinal", "column_type", "is_key", "nullable", "is_unique",
        )
        .distinct()
        .collect()
    )
    grouped: dict[tuple[str, str, str], list] = {}
    for r in rows:
        grouped.setdefault((r.database_name.lower(), r.schema_name.lower(), r.table_name.lower()), []).append(r)
    specs = {}
    for k, rs in grouped.items():
        rs.sort(key=lambda r: (r.ordinal, r.column_name))
        cols = tuple(
            ColumnSpec(
                name=r.column_name,
                declared=r.column_type,
                ordinal=r.ordinal,
                nullable=bool(r.nullable),
                unique=bool(r.is_unique),
                key=bool(r.is_key),
            )
            for r in rs
        )
        first = rs[0]
        specs[k] = TableSpec(first.server, first.database_name, first.schema_name, first.table_name, cols)
    return specs


def table_spec(defs: DataFrame, database: str, schema: str, table: str) -> TableSpec:
    specs = table_specs(defs.filter(
        (F.lower("database_name") == database.lower())
        & (F.lower("schema_name") == schema.lower())
        & (F.lower("table_name") == table.lower())
    ))
    try:
        return specs[(database.lower(), schema.lower(), table.lower())]
    except KeyError:
        raise KeyError(f"no declared table {database}.{schema}.{table}") from None
