"""Built-in column expressions shared by the operators."""

from linetally.functions.clock import clf_event_time, hour_start, whole_seconds_between
from linetally.functions.text import (
    CONTROL_AND_SPACE,
    checked_int,
    checked_long,
    field,
    first_space_field,
    is_blank,
    path_segment,
    split_fields,
    trim_control,
    upper_tokens,
    whitespace_tokens,
)

__all__ = [
    "CONTROL_AND_SPACE",
    "checked_int",
    "checked_long",
    "clf_event_time",
    "field",
    "first_space_field",
    "hour_start",
    "is_blank",
    "path_segment",
    "split_fields",
    "trim_control",
    "upper_tokens",
    "whitespace_tokens",
    "whole_seconds_between",
]
