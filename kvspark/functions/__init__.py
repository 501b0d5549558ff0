"""Column functions: tokenizing, phrase length, delimited fields, URL hosts and text lines."""

from kvspark.functions.columns import as_column
from kvspark.functions.text import (
    GOVERNMENT_SUFFIXES,
    TOKEN_PATTERN,
    URL_HOST_PATTERN,
    delimited_field,
    host_has_suffix,
    is_decimal_long,
    normalized_url,
    phrase_length,
    split_fields,
    star_bar,
    to_delimited_line,
    tokenize,
    tsv_line,
    url_host,
)

__all__ = [
    "GOVERNMENT_SUFFIXES",
    "TOKEN_PATTERN",
    "URL_HOST_PATTERN",
    "as_column",
    "delimited_field",
    "host_has_suffix",
    "is_decimal_long",
    "normalized_url",
    "phrase_length",
    "split_fields",
    "star_bar",
    "to_delimited_line",
    "tokenize",
    "tsv_line",
    "url_host",
]
