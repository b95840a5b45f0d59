"""Table specifications: what a captured table looks like at its target."""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mirrorlog.functions import wire
from mirrorlog.functions.types import max_length_of, parse_declared, spark_type_name


@dataclass(frozen=True)
class ColumnSpec:
    """A column: its declared source type, the unit in which messages count its
    times (``millis``, ``micros`` or ``nanos``) and, where the declaration does
    not decide it, its type at the target."""

    name: str
    declared: str
    ordinal: int = 0
    nullable: bool = True
    unique: bool = False
    key: bool = False
    unit: str = "micros"
    target: str | None = None

    @property
    def spark_type(self) -> str:
        name = self.target or spark_type_name(self.declared)
        if name is None:
            raise ValueError(f"column {self.name}: no Spark type for {self.declared!r}")
        return name

    @property
    def max_length(self) -> int | None:
        return max_length_of(self.declared)


@dataclass(frozen=True)
class TableSpec:
    """A captured table: its origin, ordered columns and key columns."""

    server: str
    database: str
    schema: str
    table: str
    columns: tuple[ColumnSpec, ...] = field(default_factory=tuple)

    @property
    def keys(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns if c.key)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(c.name for c in self.columns)

    @property
    def topic(self) -> str:
        return f"{self.server}.{self.database}.{self.schema}.{self.table}"

    @property
    def full_name(self) -> str:
        return f"{self.database}.{self.schema}.{self.table}"

    @property
    def landing_table(self) -> str:
        return f"{self.schema.upper()}_{self.table}"

    def require_key(self) -> tuple[str, ...]:
        if not self.keys:
            raise ValueError(f"table {self.full_name} declares no key column; it cannot be merged")
        return self.keys

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def with_overrides(self, overrides: dict[str, str]) -> TableSpec:
        """Replace declared types, by column name or by base type (``{"datetimeoffset": "nvarchar(64)"}``)."""
        cols = tuple(replace(c, declared=overrides.get(c.name, overrides.get(parse_declared(c.declared)[0], c.declared))) for c in self.columns)
        return replace(self, columns=cols)

    def with_extra_columns(self, extra: list[ColumnSpec]) -> TableSpec:
        """Add columns that are not declared: seen in messages or in a stored target."""
        have = {c.name.lower() for c in self.columns}
        n = len(self.columns)
        added = [replace(c, ordinal=n + i + 1) for i, c in enumerate(extra) if c.name.lower() not in have]
        return replace(self, columns=self.columns + tuple(added))

    def schema_struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, T._parse_datatype_string(c.spark_type)) for c in self.columns])


def decode_value(raw: Column, col: ColumnSpec) -> Column:
    """Type one raw image value (JSON text) per its declared type and wire encoding."""
    base, _ = parse_declared(col.declared)
    target = col.spark_type
    if target == "date":
        return wire.date_from_days(raw)
    if target == "timestamp_ntz":
        return wire.ntz_from_micros(wire.micros_of(raw, col.unit))
    if target == "timestamp":
        return wire.instant_from_iso(raw)
    if target.startswith("decimal"):
        dt = T._parse_datatype_string(target)
        return wire.decimal_from_base64(raw, dt.precision, dt.scale)
    if base == "time":
        return wire.time_from_micros(wire.micros_of(raw, col.unit))
    if target == "string":
        return raw
    if target == "binary":
        return F.try_to_binary(raw, F.lit("base64"))
    return raw.try_cast(target)


def encode_value(value: Column, col: ColumnSpec) -> Column:
    """Inverse of ``decode_value``: a typed value in its wire encoding."""
    target = col.spark_type
    if target == "date":
        return wire.days_from_date(value)
    if target == "timestamp_ntz":
        return wire.units_of(wire.micros_from_ntz(value), col.unit)
    if target == "timestamp":
        return wire.iso_utc_from_instant(value)
    if target.startswith("decimal"):
        dt = T._parse_datatype_string(target)
        return wire.base64_from_decimal(value, dt.scale)
    if parse_declared(col.declared)[0] == "time":
        return wire.units_of(wire.micros_from_time(value), col.unit)
    if target == "binary":
        return F.base64(value)
    return value


def key_column(spec: TableSpec, name: str | None = None) -> Column:
    """Key value of an event: from the old image when it holds one, else the new.

    Deletes carry only the old image, so they keep a key; an update that
    changes the key stays under its old key.
    """
    k = name or spec.require_key()[0]
    col = spec.column(k)
    return decode_value(F.coalesce(F.col("before").getItem(k), F.col("after").getItem(k)), col)


def image_columns(spec: TableSpec, image: str = "after", key_from_both: bool = True) -> list[Column]:
    """Typed columns of one row image, in declared order.

    Key columns come from ``before``, else ``after`` (see ``key_column``)
    unless ``key_from_both`` is False.
    """
    out = []
    for c in spec.columns:
        if c.key and key_from_both:
            out.append(key_column(spec, c.name).alias(c.name))
        else:
            out.append(decode_value(F.col(image).getItem(c.name), c).alias(c.name))
    return out
