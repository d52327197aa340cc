"""Clean electric-vehicle charging sessions and forecast their hourly demand on Apache Spark."""

__version__ = "0.1.0"
