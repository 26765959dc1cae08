"""Chart table operations: dashboard KPIs, data quality reports, trends and maintenance."""
