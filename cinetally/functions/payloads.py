"""Strict validation of JSON payloads, as Column expressions.

A payload is parsed once into a VARIANT with ``try_parse_json``; Spark's parser is
strict JSON (double quotes only, no NaN, no leading zeros, no duplicate member names),
so anything it refuses is invalid JSON. Each field is then checked on its JSON type,
taken from ``schema_of_variant``: ``from_json`` alone would accept ``"title": 5`` or
single quotes and silently null ``"_id": 1.0``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGRAL_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
FLOAT_KINDS = ("FLOAT", "DOUBLE")
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def parsed(value: str | Column) -> Column:
    """The payload as a VARIANT, or NULL when it is not valid JSON."""
    return F.try_parse_json(F.col(value) if isinstance(value, str) else value)


def is_object(variant: Column) -> Column:
    """True when the top-level JSON value is an object."""
    return F.schema_of_variant(variant).startswith("OBJECT")


def field_kind(variant: Column, name: str) -> Column:
    """JSON type of a member: 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE', 'STRING', 'VOID' for
    null, ...; NULL when the member is missing."""
    return F.schema_of_variant(F.try_variant_get(variant, f"$.{name}", "variant"))


def is_number_kind(kind: Column) -> Column:
    return kind.isin(*INTEGRAL_KINDS) | kind.isin(*FLOAT_KINDS) | kind.startswith("DECIMAL")


def member_columns(variant: Column, name: str, as_number: bool = False,
                   as_int32: bool = False, as_string: bool = False,
                   from_text: bool = False) -> dict[str, Column]:
    """Per-member columns, each computed once: ``<name>__kind`` and the typed value(s).

    Kinds are those of ``schema_of_variant``: 'BIGINT', 'DECIMAL(p,s)', 'DOUBLE',
    'STRING', 'VOID' for JSON null, NULL when the member is missing. With ``from_text``,
    a string whose whole text is a JSON number is read as that number.
    """
    path = f"$.{name}"
    kind = field_kind(variant, name)
    if from_text:
        text = F.try_variant_get(variant, path, "string")
        variant = F.when((kind == "STRING") & text.rlike(JSON_NUMBER), F.try_parse_json(text)) \
            .otherwise(F.try_variant_get(variant, path, "variant"))
        path, kind = "$", F.schema_of_variant(variant)
    cols = {f"{name}__kind": kind}
    if as_number or as_int32:
        cols[f"{name}__double"] = F.try_variant_get(variant, path, "double")
    if as_int32:
        cols[f"{name}__int"] = F.try_variant_get(variant, path, "int")
    if as_string:
        cols[f"{name}__string"] = F.try_variant_get(variant, path, "string")
    return cols


def _missing(kind: Column, variant: Column, name: str) -> Column:
    """Reason for an absent member; a payload that is not an object has no members."""
    return F.when(is_object(variant), F.lit(f"missing {name}")).otherwise(F.lit("not an object"))


def id_checks(variant: Column, name: str = "_id") -> tuple[Column, Column]:
    """(reason or NULL, INT value) for a required 32-bit whole-number member, over the
    columns of ``member_columns(..., as_int32=True)``.

    Integers are whole; a decimal is whole when its scale is 0 (the parser stores
    ``12.0`` as 12); a double (exponent notation) when it equals its floor. The INT
    value is NULL outside -2147483648..2147483647.
    """
    kind = F.col(f"{name}__kind")
    as_double = F.col(f"{name}__double")
    whole = (kind.isin(*INTEGRAL_KINDS) | kind.endswith(",0)")
             | (kind.isin(*FLOAT_KINDS) & (as_double == F.floor(as_double))))
    value = F.col(f"{name}__int")
    reason = (F.when(kind.isNull(), _missing(kind, variant, name))
              .when(kind == "VOID", F.lit(f"{name} is null"))
              .when(~is_number_kind(kind), F.lit(f"{name} not a number"))
              .when(~whole, F.lit(f"{name} not whole"))
              .when(value.isNull(), F.lit(f"{name} out of 32-bit range")))
    return reason, F.when(whole, value)


def string_checks(variant: Column, name: str) -> tuple[Column, Column]:
    """(reason or NULL, value) for a required string member, kept exactly as decoded."""
    kind = F.col(f"{name}__kind")
    reason = (F.when(kind.isNull(), _missing(kind, variant, name))
              .when(kind == "VOID", F.lit(f"{name} is null"))
              .when(kind != "STRING", F.lit(f"{name} not a string")))
    return reason, F.col(f"{name}__string")


def number_checks(variant: Column, name: str) -> tuple[Column, Column]:
    """(reason or NULL, DOUBLE value) for a required JSON number member."""
    kind = F.col(f"{name}__kind")
    reason = (F.when(kind.isNull(), _missing(kind, variant, name))
              .when(kind == "VOID", F.lit(f"{name} is null"))
              .when(~is_number_kind(kind), F.lit(f"{name} not a number")))
    return reason, F.col(f"{name}__double")


def envelope_reason(value: Column, variant: Column) -> Column:
    """Reason a payload fails before any member is looked at, else NULL. (A payload
    that parses but is not an object fails on its first missing member.)"""
    return (F.when(value.isNull(), F.lit("null value"))
            .when(variant.isNull(), F.lit("invalid json")))


def optional_number(name: str) -> Column:
    """A member's value as DOUBLE when it is a JSON number, else NULL (over the columns
    of ``member_columns(..., as_number=True)``)."""
    return F.when(is_number_kind(F.col(f"{name}__kind")), F.col(f"{name}__double"))
