"""Row-level expressions over multiple columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def all_not_null(*columns: str) -> Column:
    """True if none of the columns is null."""
    return all_of(col(name).isNotNull() for name in columns)


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels whose condition is true, in order; an empty array, never null, if none is.

    Concatenating single-element arrays supports codegen, unlike filtering an array with a
    higher-order function. Rows with no match, the common case, skip the concatenation entirely.
    """
    empty_array = array().cast("array<string>")
    label_arrays = [
        when(condition, array(lit(label))).otherwise(empty_array)
        for label, condition in conditions.items()
    ]
    return when(
        any_of(conditions.values()), concat(empty_array, *label_arrays)
    ).otherwise(empty_array)


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none is."""
    branches = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*branches, lit(otherwise).cast("string"))


def is_orderable(data_type: DataType) -> bool:
    """False if the type is or contains a map or variant, which Spark cannot sort or hash."""
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    return not isinstance(data_type, MapType | VariantType)


def comparable_columns(
    schema: StructType, names: Iterable[str] | None = None
) -> list[Column | str]:
    """Return the named columns (all by default), serializing non-orderable ones to JSON."""
    fields = schema.fields if names is None else [schema[name] for name in names]
    return [
        field.name if is_orderable(field.dataType) else to_json(field.name)
        for field in fields
    ]


def row_salt(schema: StructType) -> Column:
    """Return a row hash that spreads the rows of one key, for use as a salt or final sort key.

    The hash includes the input partition ID so that exact duplicates are spread as well. Unlike
    a random salt, it is deterministic across task retries, so no rows are lost or duplicated.
    """
    return xxhash64(*comparable_columns(schema), spark_partition_id())
