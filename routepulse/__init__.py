"""Bus telemetry analytics on Spark: from captured feed responses to route performance."""

__version__ = "0.1.0"
