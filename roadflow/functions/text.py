"""Small text helpers: typed field access and country normalisation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(text: Column | str) -> Column:
    t = _col(text)
    return F.when(t != "", t)


def field(parts: Column, index: int) -> Column:
    """The `index`-th (0-based) element of a split line, NULL when absent."""
    return F.get(parts, index)


def typed_field(raw: Column, dtype: str) -> Column:
    """Cast a text field; empty text is NULL, unparseable text is NULL."""
    return F.when(raw != "", raw.try_cast(dtype))


def field_fails(raw: Column, typed: Column) -> Column:
    """True when a non-empty field did not parse."""
    return (raw.isNotNull() & (raw != "")) & typed.isNull()


def normalize_country(country: Column | str) -> Column:
    """Trim surrounding white space and upper-case; NULL when nothing is left."""
    c = F.upper(F.regexp_replace(_col(country), r"^\s+|\s+$", ""))
    return F.when(c != "", c)


def with_fields_once(df: DataFrame, keep: list[str], fields: list[Column]) -> DataFrame:
    """Select `keep` plus `fields`, evaluating the field expressions exactly once per row.

    Filters written later on these fields would otherwise be pushed below
    the projection with each field's whole expression inlined (a parse
    repeated for every reference). Producing the fields from a one-row
    `inline` generator keeps them computed once: predicates on generator
    output stay above it.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))
