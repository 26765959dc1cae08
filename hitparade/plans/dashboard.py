"""Dashboard jobs: overall KPIs, caching, and KPIs by filter and over time."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hitparade.charts import dashboard, kpis
from hitparade.functions.missing import not_null
from hitparade.plans.loading import LOADED_SQL, restore_csv_archive
from hitparade.schema import CHART_DATA_SCHEMA, DATA_COLUMNS
from hitparade.sources import tables
from hitparade.sources.cache import TableCache
from hitparade.sources.filesystem import FileSystem
from hitparade.sources.scratch import materialize, new_scratch_path

# The cache stores every input column, so the loaders select only those the dashboard needs.
_TILE_COLUMNS = ("title", "artist", "region", "streams")
_FILTER_COLUMNS = ("chart", "region")

TILES_SQL = """count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists,
       count(DISTINCT region) AS regions, CAST(sum(streams) AS BIGINT) AS total_streams"""


def kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chart table's four KPIs: songs, artists, regions and streams."""
    return dashboard.kpi_overview(tables.chart_entries(spark, data_dir))


KPI_OVERVIEW_SQL = f"SELECT {TILES_SQL} FROM chart_entries"


def user_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV files in a pro session and serve the user page's KPIs from the shared table."""
    folder = restore_csv_archive(spark, data_dir)
    with dashboard.Dashboard(spark) as app:
        with app.open(folder, dashboard.PRO_ROLE), app.open(
            folder, "user"
        ) as user_session:
            return materialize(user_session.page(), "tiles")


USER_DASHBOARD_SQL = f"{LOADED_SQL} SELECT {TILES_SQL} FROM loaded"


def _read_filter_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.chart_entries(spark, data_dir).select(*_FILTER_COLUMNS)


def cached_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's filter options and their row counts from a single cached read."""
    with TableCache(spark, _read_filter_columns) as cache, cache.lease(
        data_dir
    ) as lease:
        option_dfs = [
            lease.table.where(not_null(col_name))
            .groupBy(
                F.lit(col_name).alias("column_name"), F.col(col_name).alias("choice")
            )
            .agg(F.count("*").alias("n"))
            for col_name in _FILTER_COLUMNS
        ]
        return materialize(reduce(DataFrame.union, option_dfs), "filter-choices")


CACHED_TABLE_SQL = """
SELECT column_name, choice, count(*) AS n
FROM (UNPIVOT (SELECT chart, region FROM chart_entries) ON * INTO NAME column_name VALUE choice)
GROUP BY ALL
"""


def _read_tile_columns(spark: SparkSession, folder: str) -> DataFrame:
    entries_df = spark.read.schema(CHART_DATA_SCHEMA).parquet(
        folder, recursiveFileLookup=True
    )
    return entries_df.select(*_TILE_COLUMNS)


class _SourceFolder:
    """A scratch copy of the chart table, with staged updates that ``land_feed`` moves into it."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        folder = new_scratch_path(spark, "dashboard-source")
        self.path = f"{folder}/source"
        self._incoming = f"{folder}/incoming"
        self._files = FileSystem(spark, folder)
        tables.read_chart_data(spark, data_dir).write.parquet(self.path)
        tables.chart_updates(spark, data_dir).select(*DATA_COLUMNS).write.parquet(
            self._incoming
        )

    def land_feed(self) -> None:
        self._files.move(self._incoming, f"{self.path}/feed")


def _compute_kpis(df: DataFrame, label: Column) -> DataFrame:
    """Eagerly compute a cached table's KPIs and row count, tagged with ``label``."""
    agg_exprs = F.count("*").alias("n_rows"), *dashboard.kpi_aggregates(df)
    return materialize(df.agg(label, *agg_exprs), "tiles")


def cache_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot KPIs after loading, after new files make the cache stale, and after a refresh."""
    source = _SourceFolder(spark, data_dir)
    with TableCache(spark, _read_tile_columns) as cache:

        def snapshot_kpis(phase: str) -> DataFrame:
            with cache.lease(source.path) as lease:
                return _compute_kpis(lease.table, F.lit(phase).alias("phase"))

        initial_df = snapshot_kpis("loaded")
        source.land_feed()
        stale_df = snapshot_kpis("stale")
        cache.refresh(source.path)
        return initial_df.union(stale_df).union(snapshot_kpis("refreshed"))


def _before_and_after_sql(label: str, before: list[str], after: list[str]) -> str:
    return f"""
SELECT unnest({before}) AS {label}, count(*) AS n_rows, {TILES_SQL} FROM chart_entries
UNION ALL
SELECT unnest({after}), count(*), {TILES_SQL}
FROM (FROM chart_entries UNION ALL BY NAME FROM chart_updates)
"""


CACHE_REFRESH_SQL = _before_and_after_sql("phase", ["loaded", "stale"], ["refreshed"])


def dashboard_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the KPIs for four overlapping sessions as new files arrive and users log out.

    Each logout invalidates the shared cache. Session b opens before the updates arrive and reads
    only after two other sessions have logged out, but still sees its original snapshot.
    """
    source = _SourceFolder(spark, data_dir)

    def read_and_log_out(**sessions: dashboard.Session) -> list[DataFrame]:
        kpi_dfs = []
        for name, session in sessions.items():
            kpi_dfs.append(_compute_kpis(session.table, F.lit(name).alias("session")))
            session.log_out()
        return kpi_dfs

    with dashboard.Dashboard(spark, _read_tile_columns) as app:
        session_a = app.open(source.path)
        session_b = app.open(source.path)
        source.land_feed()
        kpi_dfs = read_and_log_out(a=session_a)
        session_c = app.open(source.path)
        session_d = app.open(source.path)
        kpi_dfs += read_and_log_out(c=session_c, b=session_b, d=session_d)
    return reduce(DataFrame.union, kpi_dfs)


DASHBOARD_SESSIONS_SQL = _before_and_after_sql("session", ["a", "b"], ["c", "d"])


def kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute KPIs for every combination of region, chart and month filters."""
    return kpis.kpi_cube(tables.chart_entries(spark, data_dir))


KPI_CUBE_SQL = f"""
SELECT coalesce(nullif(concat_ws(',',
           CASE WHEN grouping(region) = 0 THEN 'region' END,
           CASE WHEN grouping(chart) = 0 THEN 'chart' END,
           CASE WHEN grouping(chart_month) = 0 THEN 'chart_month' END), ''), 'all') AS level,
       region, chart, chart_month, {TILES_SQL}
FROM (SELECT *, CAST(date_trunc('month', chart_date) AS DATE) AS chart_month FROM chart_entries)
GROUP BY CUBE (region, chart, chart_month)
HAVING (grouping(region) = 1 OR region IS NOT NULL)
   AND (grouping(chart) = 1 OR chart IS NOT NULL)
   AND (grouping(chart_month) = 1 OR chart_month IS NOT NULL)
"""


def kpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative KPIs by chart date."""
    return kpis.kpi_growth(tables.chart_entries(spark, data_dir))


KPI_GROWTH_SQL = """
WITH standing AS (
    SELECT DISTINCT chart_date, count(DISTINCT title) OVER so_far AS songs,
           count(DISTINCT artist) OVER so_far AS artists,
           count(DISTINCT region) OVER so_far AS regions,
           CAST(sum(streams) OVER so_far AS BIGINT) AS total_streams
    FROM chart_entries WHERE chart_date IS NOT NULL
    WINDOW so_far AS (ORDER BY chart_date)
)
SELECT chart_date, songs, artists, regions,
       songs - lag(songs, 1, 0) OVER (ORDER BY chart_date) AS new_songs, total_streams
FROM standing
"""


def trailing_week_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over a trailing seven-day window for each region and chart date."""
    return kpis.trailing_week_kpis(tables.chart_entries(spark, data_dir))


TRAILING_WEEK_KPIS_SQL = """
SELECT day.region, day.chart_date, count(DISTINCT entry.chart_date) AS n_days,
       count(DISTINCT title) AS songs, count(DISTINCT artist) AS artists,
       CAST(sum(streams) AS BIGINT) AS total_streams
FROM (SELECT DISTINCT region, chart_date FROM chart_entries) AS day
JOIN chart_entries AS entry
  ON entry.region = day.region AND entry.chart_date BETWEEN day.chart_date - 6 AND day.chart_date
GROUP BY day.region, day.chart_date
"""
