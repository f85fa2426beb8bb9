"""fleetlake: vehicle fleet telemetry analytics on Apache Spark.

Landed newline-delimited JSON events are validated and appended to a bronze
event log, split into silver vehicle and operating-period tables, and turned
into per-track gold metrics and reports.  Every job is a DataFrame plan that
Spark partitions, shuffles and optimises; nothing is gathered on the driver.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
