"""Spark-native reporting on uploads from vehicle ignition-interlock devices.

From the tables of device uploads, drivers, dealers, distributors and
inventory items, the package derives installs, removals, service downloads
and the lock events embedded in device logs, for any set of territories or
distributors over daily, weekly or monthly periods, and writes them as
partitioned report tables with a manifest.  Every job is a declarative
DataFrame plan: one run covers every scope, period and dealer.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
