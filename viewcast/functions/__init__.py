"""Column expressions shared by the operators. All are built-in Spark
functions, so they run inside whole-stage code generation on the JVM."""

from viewcast.functions.text import (
    INT32_MAX,
    INT32_MIN,
    bucket_of,
    feature_words,
    fields,
    file_day,
    file_hour,
    in_int32,
    plain_decimal,
    seeded_uniform,
    strict_int,
    strict_long,
    strip_control,
    title_token_array,
    valid_title,
)

__all__ = [
    "INT32_MAX",
    "INT32_MIN",
    "bucket_of",
    "feature_words",
    "fields",
    "file_day",
    "file_hour",
    "in_int32",
    "plain_decimal",
    "seeded_uniform",
    "strict_int",
    "strict_long",
    "strip_control",
    "title_token_array",
    "valid_title",
]
