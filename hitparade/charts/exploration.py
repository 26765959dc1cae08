"""Build and store the standard exploratory data analysis report for loaded chart files."""

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.operators.filters import filter_above, filter_equals
from hitparade.operators.frequencies import (
    rank_by_frequency,
    group_value_counts,
    ranked_row_counts,
)
from hitparade.operators.ordering import head_rows, tail_rows, with_row_index
from hitparade.operators.profile import missing_counts, table_profile, table_shape
from hitparade.schema import FEATURED_TITLE, HIT_STREAMS_THRESHOLD
from hitparade.sources.csv_loader import CsvTable
from hitparade.sources.stored_table import StoredTable

_FINDING_SECTIONS = ("above", "lookup", "head", "tail", "title_counts", "row_counts")


def build_report_sections(
    charts: CsvTable,
    min_streams: int = HIT_STREAMS_THRESHOLD,
    title: str = FEATURED_TITLE,
) -> dict[str, DataFrame]:
    """Return the nine report sections by name, each computed independently from the full table.

    Rows keep their original ``row_idx``. ``pos`` is the position within a section or, for frequency
    tables, within each group in descending order of frequency.
    """
    df = charts.rows()
    indexed_df = charts.indexed_rows()
    return {
        "shape": table_shape(df),
        "above": _with_position(filter_above(indexed_df, "streams", min_streams)),
        "profile": table_profile(df),
        "title_counts": rank_by_frequency(
            group_value_counts(df, "chart", "title"), "chart"
        ),
        "lookup": _with_position(filter_equals(indexed_df, "title", title)),
        "row_counts": ranked_row_counts(df, "title"),
        "head": head_rows(indexed_df),
        "tail": tail_rows(indexed_df),
        "missing": missing_counts(df),
    }


def _with_position(df: DataFrame) -> DataFrame:
    return with_row_index(df, "row_idx", "pos").withColumn("pos", F.col("pos") + 1)


def write_report(sections: dict[str, DataFrame], report_dir: str) -> DataFrame:
    """Overwrite ``<report_dir>/<section>`` for each section, and return the row counts.

    The sections are independent, so they are written concurrently.
    """

    def write_section(section: str) -> DataFrame:
        table = StoredTable(sections[section].sparkSession, f"{report_dir}/{section}")
        table.replace(sections[section])
        return table.read().agg(
            F.lit(section).alias("section"), F.count("*").alias("n_rows")
        )

    with ThreadPoolExecutor(len(sections)) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(df.sparkSession)(write_section), section
            )
            for section, df in sections.items()
        ]
    return reduce(DataFrame.union, (future.result() for future in futures))


def read_findings(spark: SparkSession, report_dir: str) -> DataFrame:
    """Union the row and frequency sections of a stored report, labeled by ``section``.

    Columns missing from a section are filled with nulls.
    """
    section_dfs = (
        StoredTable(spark, f"{report_dir}/{name}")
        .read()
        .select(F.lit(name).alias("section"), "*")
        for name in _FINDING_SECTIONS
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        section_dfs,
    )
