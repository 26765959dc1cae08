"""Jobs that load, validate and export chart CSV files."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.functions.csv_fields import MISSING_TOKENS
from hitparade.schema import CHART_CSV_SCHEMA, DATA_COLUMNS
from hitparade.sources import tables
from hitparade.sources.csv_checks import audit_records, infer_types
from hitparade.sources.csv_files import archive_to_records, export_csv, restore_files
from hitparade.sources.csv_loader import load_charts, load_csv
from hitparade.sources.scratch import new_scratch_path

TOKENS_SQL = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
NUMERAL_SQL = r"' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'"


def whole_number_sql(field: str) -> str:
    decimal_expr = f"TRY_CAST({field} AS DECIMAL(38, 18))"
    return f"""CASE WHEN regexp_full_match({field}, {NUMERAL_SQL}) AND {decimal_expr} % 1 = 0
                    THEN TRY_CAST({decimal_expr} AS BIGINT) END"""


# ``records`` is every archived record with its status and fields; ``loaded`` is the typed table.
LOADED_SQL = f"""
WITH split AS (
    SELECT *, trim(raw_text, ' ') = '' AS is_blank,
           [CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(raw_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS texts
    FROM chart_csv
), records AS (
    SELECT file_name, record_id, raw_text,
           [CASE WHEN field NOT IN ({TOKENS_SQL}) THEN field END FOR field IN texts] AS fields,
           CASE WHEN is_blank THEN 'blank'
                WHEN record_id = min(record_id) OVER (PARTITION BY file_name, is_blank)
                    THEN 'header'
                WHEN len(texts) > 9 THEN 'rejected'
                ELSE 'loaded' END AS status
    FROM split
), typed AS (
    SELECT *, fields[1] AS title, {whole_number_sql("fields[2]")} AS chart_rank,
           fields[3] AS chart_date, fields[4] AS artist,
           {whole_number_sql("fields[5]")} AS track_id, fields[6] AS region, fields[7] AS chart,
           CASE lower(fields[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_explicit,
           {whole_number_sql("fields[9]")} AS streams
    FROM records
), loaded AS (
    SELECT {", ".join(DATA_COLUMNS)} FROM typed WHERE status = 'loaded'
)"""


def restore_csv_archive(spark: SparkSession, data_dir: str) -> str:
    """Restore archived records as CSV files in a scratch directory and return its path."""
    folder = new_scratch_path(spark, "chart-files")
    restore_files(tables.chart_csv(spark, data_dir), folder)
    return folder


def chart_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart files into the typed table used by the dashboard and exploration jobs."""
    return load_charts(spark, restore_csv_archive(spark, data_dir)).rows()


CHART_CSV_LOAD_SQL = f"{LOADED_SQL} SELECT * FROM loaded"


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the chart files, inferring the schema from the header and a full scan of the values."""
    return load_csv(spark, restore_csv_archive(spark, data_dir)).rows()


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List records quarantined for having too many fields, with their source files, for repair."""
    return (
        load_charts(spark, restore_csv_archive(spark, data_dir))
        .quarantine()
        .drop("reason")
    )


CSV_QUARANTINE_SQL = f"""{LOADED_SQL}
SELECT file_name, raw_text FROM records WHERE status = 'rejected'
"""


def row_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a zero-based index to the loaded rows, ordered by file name and position in the file."""
    return load_charts(spark, restore_csv_archive(spark, data_dir)).indexed_rows()


ROW_INDEX_SQL = f"""{LOADED_SQL}
SELECT row_number() OVER (ORDER BY file_name, record_id) - 1 AS row_idx, {", ".join(DATA_COLUMNS)}
FROM typed WHERE status = 'loaded'
"""


def csv_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's records by load status to detect silent data loss."""
    return audit_records(
        archive_to_records(tables.chart_csv(spark, data_dir)), CHART_CSV_SCHEMA
    )


CSV_LOAD_AUDIT_SQL = f"""{LOADED_SQL}
SELECT file_name, count(*) AS n_records,
       count(*) FILTER (status = 'blank') AS n_blank,
       count(*) FILTER (status = 'rejected') AS n_rejected,
       count(*) FILTER (status = 'loaded') AS n_loaded,
       count(*) FILTER (status = 'loaded' AND len(fields) < 9) AS n_padded,
       count(*) FILTER (status = 'loaded' AND (
           fields[2] IS NOT NULL AND chart_rank IS NULL
           OR fields[5] IS NOT NULL AND track_id IS NULL
           OR fields[8] IS NOT NULL AND is_explicit IS NULL
           OR fields[9] IS NOT NULL AND streams IS NULL)) AS n_ill_typed
FROM typed GROUP BY file_name
"""


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types per file to identify files that would break schema inference."""
    return infer_types(
        archive_to_records(tables.chart_csv(spark, data_dir)), DATA_COLUMNS
    )


CSV_TYPE_INFERENCE_SQL = f"""{LOADED_SQL}, cells AS (
    SELECT file_name, unnest(range(9)) AS ordinal, unnest({list(DATA_COLUMNS)}) AS column_name,
           unnest(fields) AS field
    FROM records WHERE status = 'loaded'
)
SELECT file_name, ordinal, column_name,
       CASE WHEN count(field) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(field, ' *[+-]?[0-9]+ *'))
                 AND count(TRY_CAST(field AS BIGINT)) = count(field) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, {NUMERAL_SQL})) THEN 'double'
            WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS dtype,
       count(field) AS n_present
FROM cells GROUP BY file_name, ordinal, column_name
"""


def chart_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the chart table to CSV files and return the reloaded rows."""
    folder = new_scratch_path(spark, "chart-export")
    export_csv(tables.read_chart_data(spark, data_dir), folder)
    return load_charts(spark, folder).rows()


CHART_CSV_EXPORT_SQL = f"""
SELECT CASE WHEN title NOT IN ({TOKENS_SQL}) THEN title END AS title, chart_rank,
       CAST(chart_date AS VARCHAR) AS chart_date,
       CASE WHEN artist NOT IN ({TOKENS_SQL}) THEN artist END AS artist, track_id,
       CASE WHEN region NOT IN ({TOKENS_SQL}) THEN region END AS region,
       CASE WHEN chart NOT IN ({TOKENS_SQL}) THEN chart END AS chart, is_explicit, streams
FROM chart_entries
"""
