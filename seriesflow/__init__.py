"""Air-quality time series on Spark: from raw sensor documents to PM2.5 forecasts."""

__version__ = "0.1.0"
