"""Models of the chart data, trained and applied with Spark."""
