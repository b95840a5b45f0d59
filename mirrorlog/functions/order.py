"""Orders of change events.

Two orders decide which event of a key is the newest:

* **capture** order is what the scheduled merge uses: capture time
  (``ts_ms``) first, then commit time, then the log position.
* **commit** order is what a rebuild from the whole log uses: commit time
  (``source_ts_ms``) first, then the log position.

Both compare field by field, newest first, with nulls losing to any value;
log sequence numbers are fixed-width hex, so text order is log order. The
delivery position (offset, then partition) breaks any remaining tie, so two
distinct messages never compare equal.

Orders are expressed as a struct: ``max(struct(order, values))`` then picks
the newest event per key as an aggregate, which Spark pre-aggregates on the
map side. That keeps a hot key (one row taking a large share of all
changes) from landing whole in one task, as a window would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPTURE = ("ts_ms", "source_ts_ms", "commit_lsn", "change_lsn", "event_serial_no", "offset", "partition")
COMMIT = ("source_ts_ms", "commit_lsn", "change_lsn", "event_serial_no", "offset", "partition")

ORDERS = {"capture": CAPTURE, "commit": COMMIT}


def order_fields(order: str) -> tuple[str, ...]:
    """Column names of an event order, most significant first."""
    try:
        return ORDERS[order]
    except KeyError:
        raise ValueError(f"unknown event order {order!r}; use one of {sorted(ORDERS)}") from None


def order_struct(order: str) -> Column:
    """A struct whose natural ordering is the event order (greater = newer)."""
    return F.struct(*[F.col(c).alias(c) for c in order_fields(order)])


def newest_first(order: str) -> list[Column]:
    """Sort expressions listing events newest first, nulls last."""
    return [F.col(c).desc_nulls_last() for c in order_fields(order)]


def oldest_first(order: str) -> list[Column]:
    """Sort expressions listing events oldest first, nulls first."""
    return [F.col(c).asc_nulls_first() for c in order_fields(order)]
