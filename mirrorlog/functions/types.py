"""Declared source types and their Spark target types.

Type names are matched case-insensitively on the base name before any
``(``; sizes, precision and scale are kept. The same table serves two
callers: ``spark_type_of`` in Python, to build a target schema, and
``spark_type_column`` as a Spark expression, to report the mapping of a
whole catalog of definitions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Source type base name -> Spark target type, for types without parameters
# that matter. decimal/numeric take precision and scale from the declaration.
BASE_TYPES = {
    "bit": "boolean",
    "date": "date",
    "datetime": "timestamp_ntz",
    "datetime2": "timestamp_ntz",
    "smalldatetime": "timestamp_ntz",
    "datetimeoffset": "timestamp",
    "float": "double",
    "real": "double",
    "int": "int",
    "integer": "int",
    "bigint": "bigint",
    "smallint": "smallint",
    "tinyint": "smallint",
    "money": "decimal(19,4)",
    "smallmoney": "decimal(10,4)",
    "char": "string",
    "nchar": "string",
    "varchar": "string",
    "nvarchar": "string",
    "text": "string",
    "ntext": "string",
}

# Further source types that targets can hold. Reports of the declared mapping
# leave these open, so that a person decides on them.
FURTHER_TYPES = {
    "time": "string",
    "uniqueidentifier": "string",
    "xml": "string",
    "sql_variant": "string",
    "hierarchyid": "string",
    "geometry": "string",
    "geography": "string",
    "binary": "binary",
    "varbinary": "binary",
    "image": "binary",
}

# Text types whose declared size is a maximum length in characters.
TEXT_TYPES = ("char", "nchar", "varchar", "nvarchar", "text", "ntext")
DECIMAL_TYPES = ("decimal", "numeric")

_DECL = re.compile(r"^\s*([A-Za-z_][A-Za-z0-9_]*)\s*(?:\(\s*([^)]*)\))?\s*$")


def parse_declared(declared: str) -> tuple[str, list[str]]:
    """Base name (lower case) and the arguments in parentheses of a declared type."""
    m = _DECL.match(declared or "")
    if not m:
        return (declared or "").strip().lower(), []
    args = [a.strip() for a in (m.group(2) or "").split(",") if a.strip()]
    return m.group(1).lower(), args


def spark_type_name(declared: str) -> str | None:
    """Spark type name for a declared source type, or None when unknown."""
    base, args = parse_declared(declared)
    if base in DECIMAL_TYPES:
        if len(args) == 2 and all(a.isdigit() for a in args):
            return f"decimal({int(args[0])},{int(args[1])})"
        if len(args) == 1 and args[0].isdigit():
            return f"decimal({int(args[0])},0)"
        return "decimal(18,0)" if not args else None
    return BASE_TYPES.get(base) or FURTHER_TYPES.get(base)


def max_length_of(declared: str) -> int | None:
    """Declared maximum length of a text type; None for max, none or other types."""
    base, args = parse_declared(declared)
    if base in TEXT_TYPES and len(args) == 1 and args[0].isdigit():
        return int(args[0])
    return None


def spark_type_of(declared: str) -> T.DataType:
    name = spark_type_name(declared)
    if name is None:
        raise ValueError(f"no Spark type for declared type {declared!r}; pass an override")
    return T._parse_datatype_string(name)


def spark_type_column(declared: Column | str) -> Column:
    """Spark expression: declared type text -> Spark type name (null if unknown)."""
    d = F.col(declared) if isinstance(declared, str) else declared
    base = F.lower(F.trim(F.regexp_extract(d, r"^\s*([A-Za-z_][A-Za-z0-9_]*)", 1)))
    args = F.regexp_extract(d, r"\(\s*([^)]*)\)", 1)
    p = F.regexp_extract(args, r"^\s*(\d+)", 1)
    s = F.regexp_extract(args, r"^\s*\d+\s*,\s*(\d+)\s*$", 1)
    lookup = F.create_map(*[x for k, v in BASE_TYPES.items() for x in (F.lit(k), F.lit(v))])
    decimal = (
        F.when((p != "") & (s != ""), F.format_string("decimal(%d,%d)", p.cast("int"), s.cast("int")))
        .when((p != "") & (F.trim(args).rlike(r"^\d+$")), F.format_string("decimal(%d,0)", p.cast("int")))
        .when(F.trim(args) == "", F.lit("decimal(18,0)"))
    )
    return F.when(base.isin(*DECIMAL_TYPES), decimal).otherwise(F.element_at(lookup, base))


def max_length_column(declared: Column | str) -> Column:
    d = F.col(declared) if isinstance(declared, str) else declared
    base = F.lower(F.trim(F.regexp_extract(d, r"^\s*([A-Za-z_][A-Za-z0-9_]*)", 1)))
    n = F.regexp_extract(d, r"\(\s*(\d+)\s*\)", 1)
    return F.when(base.isin(*TEXT_TYPES) & (n != ""), n.cast("int"))
