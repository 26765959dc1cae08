"""Music-chart analytics on Apache Spark.

``functions``  column expressions
``operators``  DataFrame operators that work on any flat table
``sources``    CSV loading and export, caching and stored tables
``charts``     the dashboard, reports and chart table maintenance
``models``     forecasting, estimation and segmentation models trained on chart data
``streaming``  jobs that incrementally update results from a feed
``plans``      predefined jobs that take a SparkSession and an input table directory
"""
