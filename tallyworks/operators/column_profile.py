"""What the columns of a table of strings hold, for CSV files that come without a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, bit_and, col, count, inline, lit, struct, when

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
ISO_TIMESTAMP_START = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]|\z)"
# The kinds that a value fits, as bits. A column fits those that all its values share.
INTEGER_BIT, NUMBER_BIT, TIMESTAMP_BIT = 1, 2, 4
KIND_TYPES = {
    "integer": "bigint",
    "number": "double",
    "timestamp": "timestamp",
    "text": "string",
}


def profile_columns(strings: DataFrame) -> DataFrame:
    """``(column_name, kind, n_rows, n_null)`` from one pass over all values; no sample decides a type.

    ``kind`` is the first of ``integer``, ``number`` and ``timestamp`` that every non-null value fits, and
    ``text`` if there is none or the column is all null.
    """
    profiles = (_profile(name, _column(name)) for name in strings.columns)
    return strings.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def with_inferred_types(strings: DataFrame) -> DataFrame:
    """Cast every column to the type of its kind."""
    profiles = profile_columns(strings).collect()
    return strings.select(
        *(_column(row.column_name).cast(KIND_TYPES[row.kind]) for row in profiles)
    )


def _column(name: str) -> Column:
    """The column of exactly this name, which may hold dots and backticks."""
    return col(f"`{name.replace('`', '``')}`")


def _profile(name: str, value: Column) -> Column:
    def reads_as(pattern: str, data_type: str) -> Column:
        return value.rlike(pattern) & value.try_cast(data_type).isNotNull()

    shared = bit_and(
        when(reads_as(WHOLE_NUMBER, "bigint"), INTEGER_BIT | NUMBER_BIT)
        .when(value.rlike(NUMBER), NUMBER_BIT)
        .when(reads_as(ISO_TIMESTAMP_START, "timestamp"), TIMESTAMP_BIT)
        .when(value.isNotNull(), 0)
    )
    kind = (
        when(shared == INTEGER_BIT | NUMBER_BIT, "integer")
        .when(shared == NUMBER_BIT, "number")
        .when(shared == TIMESTAMP_BIT, "timestamp")
        .otherwise("text")
    )
    return struct(
        lit(name).alias("column_name"),
        kind.alias("kind"),
        count("*").alias("n_rows"),
        (count("*") - count(value)).alias("n_null"),
    )
