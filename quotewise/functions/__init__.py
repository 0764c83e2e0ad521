"""Column functions: lenient casts, epoch conversion, labels and orderings."""

from quotewise.functions.casts import (
    boolean_label,
    epoch_millis_to_timestamp,
    format_timestamp,
    integer_text,
    is_finite,
    lenient_boolean,
    lenient_double,
    lenient_int,
    typed_column,
)

__all__ = [
    "boolean_label",
    "epoch_millis_to_timestamp",
    "format_timestamp",
    "integer_text",
    "is_finite",
    "lenient_boolean",
    "lenient_double",
    "lenient_int",
    "typed_column",
]
