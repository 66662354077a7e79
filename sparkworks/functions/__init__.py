"""Column expressions over text, arrays and maps (all JVM-side built-ins)."""

from sparkworks.functions.text import (
    WHITESPACE_CLASS,
    array_parts,
    explode_tokens,
    format_sentence,
    has_substring,
    has_token,
    is_decimal_text,
    is_integer_text,
    keyed_map,
    lower_text,
    next_repeat,
    parse_or_sentinel,
    shift_scale,
    split_text,
    strip_control,
    text_length,
    trim_fields,
    zip_to_map,
)

__all__ = [
    "WHITESPACE_CLASS",
    "array_parts",
    "explode_tokens",
    "format_sentence",
    "has_substring",
    "has_token",
    "is_decimal_text",
    "is_integer_text",
    "keyed_map",
    "lower_text",
    "next_repeat",
    "parse_or_sentinel",
    "shift_scale",
    "split_text",
    "strip_control",
    "text_length",
    "trim_fields",
    "zip_to_map",
]
