"""Helpers for adding result columns to a DataFrame without colliding with its other columns."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    lit,
    octet_length,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

WHITE_SPACE = " \t\n\x0b\x0c\r"


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting columns with the same names."""
    temp_col = unused_column_prefix(df)
    packed_df = df.withColumn(temp_col, struct_col)
    field_names = packed_df.schema[temp_col].dataType.names
    return packed_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)


def left_join_lookup(df: DataFrame, lookup_df: DataFrame, **keys: Column) -> DataFrame:
    """Left join ``lookup_df`` on the given key expressions and add its non-key columns.

    Unmatched rows get nulls. The added columns overwrite existing columns with the same names.
    """
    prefix = unused_column_prefix(df)
    prefixed_df = lookup_df.toDF(*(prefix + name for name in lookup_df.columns))
    # Project the join keys as columns so they are evaluated once, before the shuffle.
    join_keys = {f"{prefix}wanted_{name}": value for name, value in keys.items()}
    join_conditions = [
        col(left_key) == col(prefix + name) for left_key, name in zip(join_keys, keys)
    ]
    value_cols = {
        name: col(prefix + name) for name in lookup_df.columns if name not in keys
    }
    joined_df = df.withColumns(join_keys).join(prefixed_df, join_conditions, "left")
    return joined_df.withColumns(value_cols).drop(*join_keys, *prefixed_df.columns)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is used per array element."""
    return transform(array(value), lambda x: func(x))[0]


def split_words(text: Column) -> Column:
    """Split text into words on spaces, tabs and line breaks. Null becomes an empty array."""
    space_delimited = regexp_replace(coalesce(text, lit("")), r"[\x09-\x0D]", " ")
    return array_remove(split(space_delimited, " "), "")


def normalise_whitespace(text: Column) -> Column:
    """Trim and collapse whitespace to single spaces, avoiding the memory cost of `split_words`."""
    return trim(regexp_replace(coalesce(text, lit("")), r"\s(?:\s++|(?<! ))", " "))


def count_words(normalised_text: Column) -> Column:
    """Count the words in text already processed by `normalise_whitespace`."""
    n_spaces = octet_length(normalised_text) - octet_length(
        replace(normalised_text, lit(" "))
    )
    return when(normalised_text == "", 0).otherwise(n_spaces + 1).cast("long")


def unused_column_prefix(df: DataFrame) -> str:
    """Return a prefix that no existing column name starts with."""
    prefix = "added_"
    while any(name.lower().startswith(prefix) for name in df.columns):
        prefix += "_"
    return prefix
