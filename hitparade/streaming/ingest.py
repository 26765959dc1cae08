"""Streaming ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from hitparade.schema import CHART_CSV_SCHEMA
from hitparade.sources.csv_lines import scan_file_batch
from hitparade.sources.csv_loader import CsvFormat, CsvTable
from hitparade.streaming.job import StreamJob


class CsvIngest(StreamJob):
    """Appends each new file to ``table`` using the batch loader's parsing and quarantine rules.

    Consumes the stream from ``stream_file_paths(spark, folder)``. Files must appear atomically, so
    write them elsewhere and move them in. A file truncated inside a quoted field is quarantined by
    file name.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        csv_format: CsvFormat = CsvFormat(CHART_CSV_SCHEMA),
    ) -> None:
        if csv_format.schema is None:
            raise ValueError(
                "a stream needs a declared schema, since its later files are unknown"
            )
        super().__init__(spark, folder)
        self.table = CsvTable(spark, f"{folder}/records", csv_format)
        self._line_end = csv_format.line_end

    def store(self, rows: DataFrame, batch_id: int) -> None:
        self.table.load_more(scan_file_batch(rows, self._line_end), batch_id)

    def result(self) -> DataFrame:
        return self.table.rows_with_file_name()
