"""Screen, monitor and evaluate market time series with Apache Spark."""

__version__ = "0.1.0"
