"""Yes/no flags and normalised grouping keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_yes(c: Column | str) -> Column:
    """True when the value, trimmed and lower-cased, is ``'yes'``; null and blank give false."""
    return F.coalesce(F.lower(F.trim(_col(c))) == F.lit("yes"), F.lit(False))


def flag(c: Column | str, keep_null: bool = False) -> Column:
    """``'yes'`` becomes 1 and anything else 0, as a ``tinyint`` so that ``avg`` is a rate.

    With ``keep_null`` a null stays null instead of becoming 0.
    """
    value = F.when(is_yes(c), F.lit(1)).otherwise(F.lit(0)).cast("tinyint")
    if keep_null:
        value = F.when(_col(c).isNull(), F.lit(None).cast("tinyint")).otherwise(value)
    return value


def norm_key(c: Column | str) -> Column:
    """Grouping key compared as text, trimmed and lower-cased; null stays null."""
    return F.lower(F.trim(_col(c).cast("string")))


def recode(c: Column | str, mapping: dict, keep_unmapped: bool = True) -> Column:
    """Map values through ``mapping``; unmapped values are kept (``replace``) or become null (``map``)."""
    table = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    mapped = F.try_element_at(table, _col(c))
    return F.coalesce(mapped, _col(c)) if keep_unmapped else mapped
