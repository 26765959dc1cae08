"""Load CSV files with headers into a typed table, persisted to avoid parsing them again."""

import logging
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from hitparade.functions.columns import column, require_no_name_conflicts
from hitparade.functions.csv_fields import (
    MISSING_TOKENS,
    is_blank,
    nullify_missing_fields,
    split_fields,
    typed_value,
)
from hitparade.operators.ordering import with_dense_index
from hitparade.operators.profile import aggregate_per_column
from hitparade.schema import CHART_CSV_SCHEMA
from hitparade.sources.csv_checks import (
    HEADER,
    LOADED,
    REJECTED,
    classify_records,
    infer_types,
)
from hitparade.sources.csv_headers import (
    header_columns,
    resolve_declared_layouts,
    resolve_header_layouts,
)
from hitparade.sources.csv_lines import scan_lines
from hitparade.sources.csv_records import (
    CUT_OFF,
    ENDS_IN_QUOTES,
    FILE,
    NOTICE,
    TruncationPolicy,
    MalformedCsvError,
    assemble_records,
    pin_file_splits,
)
from hitparade.sources.scratch import materialize, new_scratch_path, temporary_tables
from hitparade.sources.stored_table import Partitioning, StoredTable

# Sort keys that order loaded rows by file name, load sequence and position in the file.
FILE_ORDER = ("_file_name", "_load", "_split_no", "_line_id")

# Metadata stored with each record. Raw text is kept only for records that were not loaded.
_METADATA_SCHEMA = StructType(
    [
        StructField("_file_name", StringType()),
        StructField("_load", LongType()),
        StructField("_split_no", IntegerType()),
        StructField("_line_id", LongType()),
        StructField("_status", StringType()),
        StructField("_text", StringType()),
    ]
)
_STATUS_PARTITION_COLUMN = "record_status"

# Column holding the fields that do not match any declared column.
EXTRAS = "extras"
_EXTRAS_TYPE = ArrayType(
    StructType().add("name", StringType()).add("value", StringType())
)

TOO_MANY_FIELDS = "has too many fields"

_WARNINGS = {
    HEADER: "%s has the header %r; %d such file(s) were loaded all the same, "
    "see CsvTable(spark, %r).header_mismatches()",
    NOTICE: "%s %s; for all %d broken file(s), see CsvTable(spark, %r).broken_files()",
}

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CsvFormat:
    """Options for reading CSV files.

    ``schema`` is applied by position or, with ``by_name``, by exact match against each file's
    header; unmatched fields then go to a trailing ``EXTRAS`` column. Without a schema, the columns
    are the union of all headers, and types are inferred at the cost of another pass. Columns
    missing from a file are null in its rows.

    With ``strict``, a record that is truncated or has too many fields fails the load instead of
    being quarantined. ``line_end`` is only a performance hint for ``scan_lines``.
    """

    schema: StructType | None = None
    missing_tokens: Collection[str] = MISSING_TOKENS
    strict: bool = False
    by_name: bool = False
    line_end: str | None = None

    @property
    def has_extras(self) -> bool:
        """Whether loaded rows include the ``EXTRAS`` column."""
        return self.by_name and self.schema is not None


class CsvTable:
    """A table of CSV records stored at ``path``, partitioned by record status."""

    def __init__(
        self, spark: SparkSession, path: str, csv_format: CsvFormat = CsvFormat()
    ) -> None:
        partitioning = Partitioning(_STATUS_PARTITION_COLUMN, F.col("_status"))
        extras = [StructField(EXTRAS, _EXTRAS_TYPE)] if csv_format.has_extras else []
        schema = csv_format.schema and StructType(
            [*csv_format.schema, *extras, *_METADATA_SCHEMA]
        )
        self._table = StoredTable(spark, path, partitioning, schema)
        self._format = csv_format

    def load(self, lines: DataFrame) -> None:
        """Overwrite the table with the records of the scanned files.

        If a file ends inside a quoted field, all records except the truncated one are loaded.
        """
        with _parse_records(
            lines, self._format, self._table.version(), TruncationPolicy.RECORD
        ) as records:
            self._table.replace(records, verify=self._review)

    def load_more(self, lines: DataFrame, batch_id: int | None = None) -> None:
        """Append the records of the scanned files, unless ``batch_id`` is already committed.

        A file that ends inside a quoted field adds no rows, so that it can be resent in full.
        """
        with _parse_records(
            lines, self._format, self._table.version(), TruncationPolicy.FILE
        ) as records:
            self._table.append(records, batch=batch_id, verify=self._review)

    def _review(self, staged: DataFrame) -> None:
        """Validate a staged write, raising or logging issues found in its non-loaded records."""
        status = F.col("_status")
        names = _field_names(staged.drop(*_METADATA_SCHEMA.names))
        has_issue = (status != HEADER) | (split_fields(F.col("_text")) != F.lit(names))
        issues = (
            staged.where((status != LOADED) & has_issue)
            .groupBy(status)
            .agg(F.count("*"), F.min(F.struct("_file_name", "_text")))
        )
        for record_status, count, (file_name, text) in issues.collect():
            if record_status == REJECTED and self._format.strict:
                raise MalformedCsvError(
                    f"{file_name} has an over-long record: {text!r}"
                )
            if record_status in _WARNINGS:
                _log.warning(
                    _WARNINGS[record_status], file_name, text, count, self._table.path
                )

    def has_batch(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` is already committed."""
        return self._table.has_batch(batch_id)

    def rows(self) -> DataFrame:
        """Return the typed rows. Short records are padded; missing and invalid values are null."""
        return self.ordered_rows().drop(*FILE_ORDER)

    def ordered_rows(self) -> DataFrame:
        """Return the rows with the ``FILE_ORDER`` columns, for previews that need no row index."""
        return self._table.read([LOADED]).drop("_status", "_text")

    def indexed_rows(self, index_col: str = "row_idx") -> DataFrame:
        """Return the rows with a zero-based index in file order across all files."""
        *split_cols, line_col = FILE_ORDER
        return with_dense_index(
            self.ordered_rows(), F.struct(*split_cols), line_col, index_col
        ).drop(*FILE_ORDER)

    def rows_with_file_name(self) -> DataFrame:
        """Return the rows with their source ``file_name`` as the first column."""
        rows = self.ordered_rows()
        require_no_name_conflicts(rows.columns, ["file_name"])
        return rows.select(F.col("_file_name").alias("file_name"), "*").drop(
            *FILE_ORDER
        )

    def quarantine(self) -> DataFrame:
        """Return rejected and truncated records as ``file_name``, ``raw_text`` and ``reason``."""
        reason = F.when(F.col("_status") == CUT_OFF, ENDS_IN_QUOTES).otherwise(
            TOO_MANY_FIELDS
        )
        rejected = self._table.read([REJECTED, CUT_OFF]).select(
            "_file_name", "_text", reason
        )
        return rejected.toDF("file_name", "raw_text", "reason")

    def broken_files(self) -> DataFrame:
        """Return the ``file_name`` and ``problem`` of each truncated or headerless file."""
        file_errors = self._table.read([NOTICE])
        return file_errors.select("_file_name", "_text").toDF("file_name", "problem")

    def header_mismatches(self) -> DataFrame:
        """Return the files whose ``header`` differs from the ``expected`` column names."""
        headers = self._table.read([HEADER]).select(
            F.col("_file_name").alias("file_name"),
            split_fields(F.col("_text")).alias("header"),
            F.lit(_field_names(self.rows())).alias("expected"),
        )
        return headers.where(F.col("header") != F.col("expected"))

    def column_profile(self) -> DataFrame:
        """Profile each column in a single pass over the stored rows.

        Returns ``column_name``, its zero-based ``ordinal``, ``dtype``, the number of headers that
        contain it (``n_files``), and ``n_present``, ``n_missing`` and ``n_distinct`` after casting.
        """
        headers = self._table.read([HEADER]).select(
            "_file_name", F.struct("_load", "_split_no"), "_text"
        )
        file_counts = {
            col.name: col.n_files for col in header_columns(headers.toDF(*FILE, "text"))
        }
        rows = self.rows()
        names = _field_names(rows)
        types = dict(rows.dtypes)
        return aggregate_per_column(
            rows.select(*map(column, names)),
            lambda name: {
                "ordinal": F.lit(names.index(name)).cast("bigint"),
                "dtype": F.lit(types[name]),
                "n_files": F.lit(file_counts.get(name, 0)).cast("bigint"),
                "n_present": F.count(column(name)),
                "n_missing": F.count("*") - F.count(column(name)),
                "n_distinct": F.count_distinct(column(name)),
            },
        )


def _field_names(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if field.dataType.typeName() != "array"]


def load_csv(
    spark: SparkSession,
    path: str,
    csv_format: CsvFormat = CsvFormat(),
    target: str | None = None,
) -> CsvTable:
    """Load a CSV file or directory into ``target``, which defaults to a scratch path.

    Files whose header differs from the table's columns are still loaded. A warning is logged for
    them, and for truncated or headerless files.
    """
    table = CsvTable(spark, target or new_scratch_path(spark, "csv-table"), csv_format)
    table.load(scan_lines(spark, path, csv_format.line_end))
    return table


def load_charts(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | None = CHART_CSV_SCHEMA,
    missing_tokens: Collection[str] = MISSING_TOKENS,
    strict: bool = False,
    target: str | None = None,
) -> CsvTable:
    """Load a directory of chart CSV files into the table used for dashboards and exploration.

    Columns are matched by position, or by header name if ``schema`` is None.
    """
    return load_csv(spark, input_dir, CsvFormat(schema, missing_tokens, strict), target)


def load_uploads(
    spark: SparkSession, input_dir: str, strict: bool = False, target: str | None = None
) -> CsvTable:
    """Load uploaded chart files whose columns and line endings vary by sender.

    Chart columns are matched by name, and any other fields are kept in ``EXTRAS``.
    """
    return load_csv(
        spark,
        input_dir,
        CsvFormat(CHART_CSV_SCHEMA, strict=strict, by_name=True),
        target,
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records in the schema used by the load audit and type inference."""
    with pin_file_splits(spark):
        records = assemble_records(scan_lines(spark, path))
        return materialize(
            records.where(~F.col("fault").eqNullSafe(NOTICE)), "csv-records"
        )


@contextmanager
def _parse_records(
    lines: DataFrame, csv_format: CsvFormat, load: int, cut_off: TruncationPolicy
) -> Iterator[DataFrame]:
    """Parse scanned lines into typed records, which must be written before the context exits."""
    spark = lines.sparkSession
    schema = csv_format.schema
    with pin_file_splits(spark), temporary_tables(spark):
        records = assemble_records(
            lines, TruncationPolicy.LOAD if csv_format.strict else cut_off
        )
        if schema is None:
            records, names = resolve_header_layouts(records)
            schema = _infer_schema(records, names, csv_format.missing_tokens)
        elif csv_format.by_name:
            require_no_name_conflicts(schema.names, [EXTRAS])
            records = resolve_declared_layouts(records, schema.names)
        require_no_name_conflicts(
            schema.names, [*_METADATA_SCHEMA.names, _STATUS_PARTITION_COLUMN]
        )
        records = records.where(~is_blank(F.col("text")) | F.col("fault").isNotNull())
        records = classify_records(records, len(schema))
        yield _cast_to_schema(
            records.withColumn("load", F.lit(load).cast("bigint")), schema, csv_format
        )


def _cast_to_schema(
    records: DataFrame, schema: StructType, csv_format: CsvFormat
) -> DataFrame:
    values = nullify_missing_fields(
        F.col("fields"), len(schema), csv_format.missing_tokens
    )
    fields = {f"field{position}": field for position, field in enumerate(values)}
    return records.withColumns(fields).select(
        *(
            typed_value(F.col(field), schema_field.dataType).alias(schema_field.name)
            for field, schema_field in zip(fields, schema, strict=True)
        ),
        *(
            [_extract_extra_fields(csv_format.missing_tokens)]
            if csv_format.has_extras
            else []
        ),
        *(
            F.col(name.removeprefix("_")).alias(name)
            for name in (*FILE_ORDER, "_status")
        ),
        F.when(F.col("status") != LOADED, F.col("text")).alias("_text"),
    )


def _extract_extra_fields(missing_tokens: Collection[str]) -> Column:
    """Return non-missing fields that match no declared column, as name/value string pairs."""

    def to_entry(field: Column) -> Column:
        value = F.get("own_fields", field["place"])
        return F.struct(field["name"].alias("name"), value.alias("value"))

    def is_present(entry: Column) -> Column:
        return entry["value"].isNotNull() & ~entry["value"].isin(list(missing_tokens))

    return (
        F.filter(F.transform("others", to_entry), is_present)
        .cast(_EXTRAS_TYPE)
        .alias(EXTRAS)
    )


def _infer_schema(
    records: DataFrame, names: Sequence[str], missing_tokens: Collection[str]
) -> StructType:
    inferred = infer_types(
        records, names, by=(), missing_tokens=missing_tokens, infinities=True
    )
    types = dict(inferred.select("column_name", "dtype").collect())
    return StructType(
        [
            StructField(name, DataType.fromDDL(types.get(name, "double")))
            for name in names
        ]
    )
