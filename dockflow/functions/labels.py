"""Readable labels for user type and age range codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.schema import AGE_LABELS, USER_TYPE_LABELS


def _label(code: Column, labels: dict[int, str]) -> Column:
    table = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.try_element_at(table, code)


def user_type_label(code: Column) -> Column:
    """Label of a user type code; an unknown code gives NULL."""
    return _label(code, USER_TYPE_LABELS)


def age_label(code: Column) -> Column:
    """Label of an age range code; an unknown code gives NULL."""
    return _label(code, AGE_LABELS)


def with_user_type_label(trips: DataFrame) -> DataFrame:
    """Add ``user_type_label`` to each trip."""
    return trips.withColumn("user_type_label", user_type_label(F.col("user_type")))


def with_age_label(trips: DataFrame) -> DataFrame:
    """Add ``age_label`` to each trip."""
    return trips.withColumn("age_label", age_label(F.col("age_range")))
