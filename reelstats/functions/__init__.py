"""Column expressions built only from native Spark SQL functions."""

from reelstats.functions.fields import (
    field_at,
    has_fields,
    parse_finite_double,
    parse_int32,
    parse_int64,
    split_fields,
)
from reelstats.functions.text import double_text, prefix_label, tuple_line
from reelstats.functions.time import local_month, local_year, epoch_to_local

__all__ = [
    "field_at",
    "has_fields",
    "parse_finite_double",
    "parse_int32",
    "parse_int64",
    "split_fields",
    "double_text",
    "prefix_label",
    "tuple_line",
    "local_month",
    "local_year",
    "epoch_to_local",
]
