"""Column expressions: field access, validation and text forms."""

from policylens.functions.fields import (
    field,
    first_field,
    is_visible_file,
    n_fields,
    null_as_empty,
    numeric_level,
    policy_fields,
    raw_field_count,
    starts_with_field,
    utc_date,
    valid_date,
)
from policylens.functions.quoted import first_difference, padded, quoted_fields

__all__ = [
    "field",
    "first_field",
    "first_difference",
    "is_visible_file",
    "n_fields",
    "null_as_empty",
    "numeric_level",
    "padded",
    "policy_fields",
    "quoted_fields",
    "raw_field_count",
    "starts_with_field",
    "utc_date",
    "valid_date",
]
