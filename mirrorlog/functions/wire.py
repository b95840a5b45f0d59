"""Wire encodings of column values inside change messages, both ways.

The connector writes row images as JSON with these encodings:

* date: integer days since 1970-01-01
* datetime, datetime2, smalldatetime: integer microseconds since the epoch,
  no zone (milliseconds or nanoseconds where the message schema says so)
* time: the same units since midnight
* datetimeoffset: ISO-8601 text with an offset (an instant)
* decimal, numeric, money, smallmoney: base64 of the big-endian two's
  complement unscaled value; the scale comes from the declared type
* bit: JSON boolean
* binary types: base64

Every function here is a Spark column expression, so decoding stays inside
whole-stage code generation. Decoders never raise on bad input: they yield
null, and callers compare with the raw value to set failed rows aside.
All conversions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
_HEX = "0123456789abcdef"
_HEX_INVERTED = "fedcba9876543210"
_TWO_64 = 18446744073709551616


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def date_from_days(raw: Column | str) -> Column:
    """Integer days since 1970-01-01 as a date."""
    return F.date_from_unix_date(_c(raw).try_cast("int"))


def days_from_date(d: Column | str) -> Column:
    return F.unix_date(_c(d))


def ntz_from_micros(raw: Column | str) -> Column:
    """Microseconds since the epoch read as a wall-clock timestamp without zone."""
    micros = _c(raw).try_cast("bigint")
    return F.timestamp_add("MICROSECOND", micros, F.expr(_EPOCH_NTZ))


def micros_of(raw: Column | str, unit: str = "micros") -> Column:
    """An integer count of ``millis``, ``micros`` or ``nanos`` as whole microseconds."""
    n = _c(raw).try_cast("bigint")
    if unit == "millis":
        return F.try_multiply(n, F.lit(1000).cast("bigint"))
    if unit == "nanos":
        return F.call_function("div", F.try_subtract(n, F.pmod(n, F.lit(1000))), F.lit(1000))
    return n


def units_of(micros: Column, unit: str = "micros") -> Column:
    """Inverse of ``micros_of``."""
    if unit == "millis":
        return F.call_function("div", micros - F.pmod(micros, F.lit(1000)), F.lit(1000))
    return micros * 1000 if unit == "nanos" else micros


def time_from_micros(micros: Column | str) -> Column:
    """Microseconds since midnight as ``HH:mm:ss.SSSSSS``; null outside one day."""
    m = _c(micros)
    second = F.call_function("div", m, F.lit(1_000_000))
    parts = [F.call_function("div", second, F.lit(3600)), F.call_function("div", second, F.lit(60)) % 60, second % 60, m % 1_000_000]
    return F.when(m.between(0, 86_399_999_999), F.format_string("%02d:%02d:%02d.%06d", *parts))


def micros_from_time(text: Column | str) -> Column:
    """``HH:mm:ss`` with an optional fraction as microseconds since midnight."""
    return micros_from_ntz(F.concat(F.lit("1970-01-01 "), _c(text)).try_cast("timestamp_ntz"))


def micros_from_ntz(ts: Column | str) -> Column:
    """A timestamp without zone as microseconds since the epoch."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), _c(ts))


def instant_from_iso(raw: Column | str) -> Column:
    """ISO-8601 text with an offset (or Z) as an instant."""
    return _c(raw).try_cast("timestamp")


def iso_utc_from_instant(ts: Column | str) -> Column:
    """An instant as ISO-8601 UTC text, whatever the session time zone."""
    wall = F.timestamp_add("MICROSECOND", F.unix_micros(_c(ts)), F.expr(_EPOCH_NTZ))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")


def instant_from_millis(ms: Column | str) -> Column:
    """Epoch milliseconds (UTC) as an instant; a plain cast would read seconds."""
    return F.timestamp_millis(_c(ms))


def truncate_millis(ms: Column | str, unit_ms: int) -> Column:
    """Epoch milliseconds truncated to a whole unit, as an instant.

    Arithmetic on the epoch value, so the result does not depend on the
    session time zone the way ``date_trunc`` does.
    """
    m = _c(ms)
    return F.timestamp_millis(m - F.pmod(m, F.lit(unit_ms)))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of an instant, as days since 1970-01-01."""
    return F.floor(F.unix_micros(_c(ts)) / F.lit(86_400_000_000)).cast("int")


def _unsigned_from_hex(hex_digits: Column) -> Column:
    """Unsigned integer value of up to 32 hex digits, as decimal(38,0)."""
    padded = F.lpad(hex_digits, 32, "0")
    hi = F.conv(F.substring(padded, 1, 16), 16, 10).cast("decimal(38,0)")
    lo = F.conv(F.substring(padded, 17, 16), 16, 10).cast("decimal(38,0)")
    return F.try_add(F.try_multiply(hi, F.lit(str(_TWO_64)).cast("decimal(38,0)")), lo)


def decimal_from_base64(raw: Column | str, precision: int, scale: int) -> Column:
    """Base64 of a big-endian two's complement unscaled value, as decimal(p, s).

    Null when the text is not base64, is empty or longer than 16 bytes, or
    the value does not fit the declared precision. A negative value is read
    through its one's complement (``-(~x) - 1``), so no intermediate exceeds
    the magnitude of the result.
    """
    h = F.lower(F.hex(F.try_to_binary(_c(raw), F.lit("base64"))))
    negative = F.substring(h, 1, 1).isin(*"89abcdef")
    magnitude = _unsigned_from_hex(F.when(negative, F.translate(h, _HEX, _HEX_INVERTED)).otherwise(h))
    unscaled = F.when(negative, F.lit(-1) - magnitude).otherwise(magnitude)
    if scale == 0:
        value = unscaled
    elif scale <= 6:
        value = F.try_divide(unscaled, F.lit(10**scale).cast("decimal(38,0)"))
    else:
        value = F.try_multiply(unscaled, F.lit(f"1e-{scale}").cast(T.DecimalType(scale + 1, scale)))
    fits = F.length(h).between(1, 32)
    return F.when(fits, value.try_cast(T.DecimalType(precision, scale)))


def base64_from_decimal(value: Column | str, scale: int) -> Column:
    """A decimal as base64 of its 16-byte big-endian two's complement unscaled value."""
    v = _c(value).cast(T.DecimalType(38, scale))
    unscaled = F.replace(F.call_function("format_number", v, F.lit("0." + "0" * scale)) if scale else v.cast("string"), F.lit("."), F.lit("")).cast("decimal(38,0)")
    # A negative value is written as its one's complement with inverted digits, so both halves stay exact and positive.
    negative = unscaled < 0
    magnitude = F.when(negative, F.lit(-1) - unscaled).otherwise(unscaled).cast("decimal(38,0)")
    two64 = F.lit(str(_TWO_64)).cast("decimal(20,0)")
    lo = F.pmod(magnitude, two64).cast("decimal(20,0)")
    hi = F.call_function("div", magnitude, two64)
    digits = F.concat(*[F.lpad(F.lower(F.conv(half.cast("string"), 10, 16)), 16, "0") for half in (hi, lo)])
    return F.when(v.isNotNull(), F.base64(F.unhex(F.when(negative, F.translate(digits, _HEX, _HEX_INVERTED)).otherwise(digits))))


def lsn_text(b: Column | str) -> Column:
    """A 10-byte log sequence number as lower-case hex ``8:8:4`` digits."""
    h = F.lower(F.hex(_c(b)))
    padded = F.lpad(h, 20, "0")
    return F.when(
        _c(b).isNotNull(),
        F.concat_ws(":", F.substring(padded, 1, 8), F.substring(padded, 9, 8), F.substring(padded, 17, 4)),
    )


def lsn_hex(b: Column | str) -> Column:
    """A 10-byte log sequence number as 20 lower-case hex digits."""
    return F.lpad(F.lower(F.hex(_c(b))), 20, "0")
