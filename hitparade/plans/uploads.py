"""Jobs for uploaded chart files with inconsistent columns, types and line endings."""

import logging

from pyspark.sql import DataFrame, SparkSession

from hitparade.plans.loading import NUMERAL_SQL, TOKENS_SQL, whole_number_sql
from hitparade.schema import DATA_COLUMNS
from hitparade.sources import tables
from hitparade.sources.csv_files import restore_with_line_endings
from hitparade.sources.csv_headers import NoHeaderError
from hitparade.sources.csv_loader import load_csv, load_uploads
from hitparade.sources.scratch import new_scratch_path

_PROFILE = (
    "column_name string, ordinal bigint, dtype string, n_files bigint, n_present bigint, "
    "n_missing bigint, n_distinct bigint"
)

_log = logging.getLogger(__name__)

# ``headers`` holds each file's column names; ``loaded`` joins them to each valid record's fields.
_UPLOADED_SQL = rf"""
WITH bare AS (
    SELECT file_name, record_id, regexp_replace(
               CASE WHEN record_id = min(record_id) OVER (PARTITION BY file_name)
                    THEN regexp_replace(raw_text, '^\x{{FEFF}}', '') ELSE raw_text END,
               '(\r\n|\r|\n)$', '') AS text
    FROM chart_uploads
), split AS (
    SELECT file_name, record_id,
           record_id = min(record_id) OVER (PARTITION BY file_name) AS is_header,
           [replace(regexp_extract(field, '^"((?:[^"]|"")*)"', 1), '""', '"')
                || regexp_replace(field, '^"(?:[^"]|"")*"', '')
            FOR field IN regexp_extract_all(text || ',', '((?:"(?:[^"]|"")*")?[^,]*),', 1)] AS texts
    FROM bare
    WHERE trim(text, ' ') <> '' AND len(regexp_extract_all(text, '"')) % 2 = 0
), headers AS (
    SELECT file_name, texts AS names FROM split WHERE is_header
), loaded AS (
    SELECT file_name, names,
           [CASE WHEN field NOT IN ({TOKENS_SQL}) THEN field END FOR field IN texts] AS fields
    FROM split JOIN headers USING (file_name)
    WHERE NOT is_header AND len(texts) <= len(names)
)"""


def restore_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write the uploaded records back to files in scratch space and return the directory."""
    upload_dir = new_scratch_path(spark, "uploaded-files")
    restore_with_line_endings(tables.chart_uploads(spark, data_dir), upload_dir)
    return upload_dir


def chart_uploads_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files into one typed chart table by header name, keeping extra fields.

    Truncated records and those with too many fields are quarantined. Corrupt files are logged.
    """
    return load_uploads(spark, restore_uploads(spark, data_dir)).rows_with_file_name()


CHART_UPLOADS_LOAD_SQL = f"""{_UPLOADED_SQL}, placed AS (
    SELECT *, [fields[list_position(names, name)] FOR name IN {list(DATA_COLUMNS)}] AS data
    FROM loaded
)
SELECT file_name, data[1] AS title, {whole_number_sql("data[2]")} AS chart_rank,
       data[3] AS chart_date, data[4] AS artist, {whole_number_sql("data[5]")} AS track_id,
       data[6] AS region, data[7] AS chart,
       CASE lower(data[8]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_explicit,
       {whole_number_sql("data[9]")} AS streams,
       list_sort([{{'name': names[i], 'value': fields[i]}} FOR i IN range(1, len(names) + 1)
                  IF fields[i] IS NOT NULL AND names[i] NOT IN {DATA_COLUMNS}]) AS extras
FROM placed
"""


def upload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the uploaded files with an inferred schema and profile the union of their columns.

    If no file has a header, log a warning and return an empty profile.
    """
    try:
        return load_csv(spark, restore_uploads(spark, data_dir)).column_profile()
    except NoHeaderError as error:
        _log.warning("the uploads have no profile: %s", error)
        return spark.createDataFrame([], _PROFILE)


UPLOAD_PROFILE_SQL = f"""{_UPLOADED_SQL}, named AS (
    SELECT column_name, count(*) AS n_files,
           row_number() OVER (ORDER BY min((file_name, place))) - 1 AS ordinal
    FROM (SELECT file_name, unnest(names) AS column_name, unnest(range(len(names))) AS place
          FROM headers)
    GROUP BY column_name
), cells AS (
    SELECT unnest(names) AS column_name, unnest(fields) AS field FROM loaded
)
SELECT column_name, ordinal,
       CASE WHEN count(field) = 0 THEN 'double'
            WHEN bool_and(regexp_full_match(field, ' *[+-]?[0-9]+ *'))
                 AND count(TRY_CAST(field AS BIGINT)) = count(field) THEN 'bigint'
            WHEN bool_and(regexp_full_match(field, {NUMERAL_SQL} || '|[+-]?(?i:inf|infinity)'))
                THEN 'double'
            WHEN bool_and(lower(field) IN ('true', 'false')) THEN 'boolean'
            ELSE 'string' END AS dtype,
       n_files, count(field) AS n_present,
       (SELECT count(*) FROM loaded) - count(field) AS n_missing,
       CASE dtype WHEN 'bigint' THEN count(DISTINCT TRY_CAST(field AS BIGINT))
                  WHEN 'double' THEN count(DISTINCT TRY_CAST(field AS DOUBLE))
                  WHEN 'boolean' THEN count(DISTINCT lower(field))
                  ELSE count(DISTINCT field) END AS n_distinct
FROM named LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal, n_files
"""
