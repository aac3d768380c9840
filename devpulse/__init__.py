"""devpulse: developer-activity analytics on Spark.

Turns a public repository event archive into curated daily, pull-request and
weekly tables, then builds features, anomaly alerts, clusters, forecasts,
sprint-strategy recommendations and health gauges on top of them. Every
operator is a function from DataFrames to a DataFrame.
"""

__version__ = "0.1.0"
