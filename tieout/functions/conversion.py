"""Type conversions from a file's stored type to the declared type, where a plain cast would silently alter values."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    isnan,
    lit,
    raise_error,
    rint,
    timestamp_add,
    timestamp_micros,
    unix_micros,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    StructField,
    TimestampType,
)

from tieout.functions.dates import floor_div

# Floating-point types represent every integer below these limits exactly.
_EXACT_INTEGER_LIMITS = {FloatType(): 2**24, DoubleType(): 2**53}

# Arrow types with no Spark equivalent, mapped to types that Spark can scan them as.
_SCAN_TYPES = {
    pa.uint8(): pa.int16(),
    pa.uint16(): pa.int32(),
    pa.uint32(): pa.int64(),
    pa.uint64(): pa.decimal128(20),
    pa.string_view(): pa.string(),
    pa.binary_view(): pa.binary(),
    pa.null(): pa.int32(),
}


def resolve_scan_field(
    name: str, arrow_type: pa.DataType
) -> tuple[StructField, Column]:
    """Return the schema field for scanning a stored column and an expression that recovers its logical value.

    Spark rejects the nanosecond timestamps that pandas writes, so they are read as longs and truncated to microseconds.
    """
    if pa.types.is_dictionary(arrow_type):
        return resolve_scan_field(name, arrow_type.value_type)
    if isinstance(arrow_type, pa.BaseExtensionType):
        return resolve_scan_field(name, arrow_type.storage_type)
    value = lit(None) if pa.types.is_null(arrow_type) else col(name)
    if pa.types.is_timestamp(arrow_type) and arrow_type.unit == "ns":
        arrow_type = pa.int64()
        value = timestamp_micros(floor_div(value, 1000))
    spark_type = from_arrow_type(
        _SCAN_TYPES.get(arrow_type, arrow_type), prefer_timestamp_ntz=True
    )
    return StructField(name, spark_type), value.alias(name)


def _cast_to_long_exact(number: Column, exact_limit: int, error_prefix: str) -> Column:
    is_exact = (F.abs(number) < exact_limit) & (number == rint(number))
    return (
        when(number.isNull() | isnan(number), None)
        .when(is_exact, number.cast("long"))
        .otherwise(raise_error(concat(lit(error_prefix), number.cast("string"))))
    )


def cast_to_declared_type(
    stored_type: DataType, field: StructField, is_identifier: bool, source: str
) -> Column:
    """Cast the column named by ``field`` from ``stored_type`` to its declared type.

    Zone-aware timestamps are converted to UTC regardless of the session time zone. Tools without nullable integers
    store IDs as floats, which a plain cast would format as ``1.2345678E7``. Such IDs are converted back to integers,
    with NaN as null. An ID that may have lost precision fails the job with an error that names its ``source``.
    """
    value = col(field.name)
    if isinstance(stored_type, TimestampType):
        value = timestamp_add(
            "MICROSECOND", unix_micros(value), lit("1970-01-01").cast("timestamp_ntz")
        )
    elif is_identifier and stored_type in _EXACT_INTEGER_LIMITS:
        value = _cast_to_long_exact(
            value,
            _EXACT_INTEGER_LIMITS[stored_type],
            f"{field.name} in {source} is no exact whole number: ",
        )
    return value.cast(field.dataType).alias(field.name)
