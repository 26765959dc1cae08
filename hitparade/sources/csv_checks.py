"""CSV record classification, load auditing and type inference.

Input records have ``file_name``, ``text``, ``is_header`` and ``fault`` columns, and can come from
files or from an archive.
"""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from hitparade.functions.csv_fields import (
    MISSING_TOKENS,
    is_bigint,
    is_blank,
    is_boolean,
    is_infinity,
    is_numeral,
    nullify_missing_fields,
    split_fields,
    typed_value,
)
from hitparade.sources.csv_records import CUT_OFF

HEADER = "header"
BLANK = "blank"
REJECTED = "rejected"
LOADED = "loaded"

# One bit per candidate type, in order of preference. Every field is valid as a string.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4}


def classify_records(records: DataFrame, n_columns: int) -> DataFrame:
    """Add ``fields`` and ``status``. Records with too many fields are rejected, never truncated.

    Records that include their file's layout are validated against that file's header. Their
    ``fields`` are aligned to the target columns, and ``own_fields`` keeps the original fields.
    """
    has_layout = "places" in records.columns
    status = (
        F.when(F.col("fault").isNotNull(), F.col("fault"))
        .when(F.col("is_header"), HEADER)
        .when(is_blank(F.col("text")), BLANK)
        .when(
            F.size("fields") > (F.col("width") if has_layout else n_columns), REJECTED
        )
        .otherwise(LOADED)
    )
    records = records.withColumn("fields", split_fields(F.col("text"))).withColumn(
        "status", status
    )
    if not has_layout:
        return records
    aligned_fields = (
        F.get("fields", F.get("places", position)) for position in range(n_columns)
    )
    return records.withColumns(
        {"own_fields": F.col("fields"), "fields": F.array(*aligned_fields)}
    )


def audit_records(
    records: DataFrame,
    schema: StructType,
    missing_tokens: Collection[str] = MISSING_TOKENS,
) -> DataFrame:
    """Count the total, blank, rejected and loaded records in each file.

    Among loaded records, ``n_padded`` counts those with too few fields, and ``n_ill_typed`` those
    with a value that becomes null because it cannot be cast to its column's type.
    """
    status = F.col("status")
    fields = nullify_missing_fields(F.col("fields"), len(schema), missing_tokens)
    type_mismatches = [
        field.isNotNull() & typed_value(field, schema_field.dataType).isNull()
        for field, schema_field in zip(fields, schema, strict=True)
        if not isinstance(schema_field.dataType, StringType)
    ]
    return (
        classify_records(records, len(schema))
        .withColumn("is_ill_typed", reduce(or_, type_mismatches, F.lit(False)))
        .groupBy("file_name")
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(status == BLANK).alias("n_blank"),
            F.count_if(status.isin(REJECTED, CUT_OFF)).alias("n_rejected"),
            F.count_if(status == LOADED).alias("n_loaded"),
            F.count_if((status == LOADED) & (F.size("fields") < len(schema))).alias(
                "n_padded"
            ),
            F.count_if((status == LOADED) & F.col("is_ill_typed")).alias("n_ill_typed"),
        )
    )


def _compatible_type_mask(field: Column, infinities: bool) -> Column:
    # Numbers sort before "A" and booleans after it, so most text skips the numeric regexes.
    mask = (
        F.when(field >= "A", is_boolean(field).cast("int") * _TYPE_BITS["boolean"])
        .when(is_bigint(field), _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .otherwise(is_numeral(field).cast("int") * _TYPE_BITS["double"])
    )
    return (
        F.when(is_infinity(field), _TYPE_BITS["double"]).otherwise(mask)
        if infinities
        else mask
    )


def _preferred_type(mask: Column) -> Column:
    dtype = F.when(mask.isNull(), "double")
    for name, bit in _TYPE_BITS.items():
        dtype = dtype.when(mask.bitwiseAND(bit) != 0, name)
    return dtype.otherwise("string")


def infer_types(
    records: DataFrame,
    column_names: Sequence[str],
    by: Sequence[str] = ("file_name",),
    missing_tokens: Collection[str] = MISSING_TOKENS,
    infinities: bool = False,
) -> DataFrame:
    """Infer each column's type from all of its values, per file by default.

    ``dtype`` is the first of bigint, double, boolean and string that matches every non-null value.
    Dates remain strings and all-null columns are double. With ``infinities``, ``inf`` is a double.
    """
    fields = nullify_missing_fields(F.col("fields"), len(column_names), missing_tokens)
    inferred_types = [
        F.struct(
            F.lit(position).cast("bigint").alias("ordinal"),
            F.lit(column_names[position]).alias("column_name"),
            _preferred_type(F.bit_and(_compatible_type_mask(field, infinities))).alias(
                "dtype"
            ),
            F.count(field).alias("n_present"),
        )
        for position, field in enumerate(fields)
    ]

    # Avoid filtering on status: predicate pushdown would cause each record to be split twice.
    loaded_fields = F.when(F.col("status") == LOADED, F.col("fields"))
    return (
        classify_records(records, len(column_names))
        .withColumn("fields", loaded_fields)
        .groupBy(*by)
        .agg(F.when(F.count("fields") > 0, F.array(*inferred_types)).alias("verdicts"))
        .select(*by, F.inline("verdicts"))
    )
