"""Parsing of point-of-sale feed lines into sale events.

A line is an event when, with surrounding white space removed, it is a JSON
object.  Members are read by their JSON type, not coerced:

* ``timestamp``: a JSON string holding an ISO date-time
  (``yyyy-MM-ddTHH:mm:ss`` with an optional fraction, cut to microseconds, and
  an optional zone ``Z`` or ``+hh:mm``), UTC when no zone is given;
  anything else gives null;
* ``product_id`` / ``store_id``: JSON strings, kept exactly; else null;
* ``sales``: a JSON integer within 32-bit range; ``7.5``, ``"7"`` or
  ``3000000000`` give null.

Lines are parsed once into Spark's VARIANT type, whose scalar types tell a
JSON integer from a decimal or a string.  Everything is a built-in
expression, so parsing runs in the JVM inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ISO date-time text as accepted for the event time.
ISO_TIMESTAMP_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
                         r"(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?\z")
# Integral variant types; a JSON number with a fraction or exponent is a decimal or double.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
WHITESPACE = " \t\r\n"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(value="value") -> Column:
    return F.trim(_col(value), F.lit(WHITESPACE))


def parsed_line(value="value") -> Column:
    """The line as a VARIANT, or null when it is not valid JSON."""
    return F.try_parse_json(trimmed(value))


def is_object(v: Column, value="value") -> Column:
    """True for a line that is a JSON object: valid JSON whose text opens with a brace."""
    return v.isNotNull() & trimmed(value).startswith("{")


def _member(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")


def _member_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_member(v, name))


def string_member(v: Column, name: str) -> Column:
    """A member that is a JSON string, else null."""
    return F.when(_member_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def int_member(v: Column, name: str) -> Column:
    """A member that is a JSON integer within 32-bit range, else null."""
    return F.when(_member_type(v, name).isin(*INTEGER_TYPES),
                  F.try_variant_get(v, f"$.{name}", "int"))


def iso_timestamp(text: Column) -> Column:
    """ISO date-time text as a timestamp; UTC unless the text names a zone.

    The layout is checked strictly by pattern; the conversion itself is
    Spark's ISO-8601 string-to-timestamp cast, given an explicit zone so the
    session zone never matters.
    """
    # Only longer texts than this can hold more than six digits.
    text = F.when(F.length(text) > 27, F.regexp_replace(text, r"(\.[0-9]{6})[0-9]+", "$1")).otherwise(text)
    has_zone = text.rlike(r"(Z|[+-][0-9]{2}:[0-9]{2})\z")
    zoned = F.when(has_zone, text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_TIMESTAMP_PATTERN), zoned.try_cast("timestamp"))


def with_events(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Add the parsed event columns to every line (null members for junk lines).

    The line is parsed once into a variant and each member is read from it
    once.  The members leave that projection through a one-row ``inline``
    generator: filters cannot be pushed beneath a generator, so Catalyst
    never copies the JSON parse into a filter, and the timestamp text is
    converted from a plain column afterwards.
    """
    parsed = lines.select(*keep, F.col(value), parsed_line(value).alias("_v"))
    v = F.col("_v")
    obj = is_object(v, value)
    fields = F.struct(*[F.col(k) for k in keep], F.col(value).alias(value),
                      obj.alias("is_event"),
                      F.when(obj, string_member(v, "timestamp")).alias("_ts_text"),
                      F.when(obj, string_member(v, "product_id")).alias("product_id"),
                      F.when(obj, string_member(v, "store_id")).alias("store_id"),
                      F.when(obj, int_member(v, "sales")).alias("sales"))
    members = parsed.select(F.inline(F.array(fields)))
    return members.select(*keep, value, "is_event",
                          iso_timestamp(F.col("_ts_text")).alias("event_time"),
                          "product_id", "store_id", "sales")


def parse_events(lines: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Sale events of the lines that are JSON objects (junk lines give no row)."""
    return (with_events(lines, value, keep).where(F.col("is_event"))
            .select(*keep, "event_time", "product_id", "store_id", "sales"))
