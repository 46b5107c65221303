"""wipflow: work-in-process flow analytics for a wafer fab, written as Spark DataFrame jobs.

The package answers three questions about a fab's work in process:

* can each lot move now, and if not, why (``plans.status``, ``plans.snapshot``);
* how many wafers were moved per shift and business day (``operators.moves``,
  ``streaming.moves``);
* where flow is lost: WIP turn, hold and blocked shares, cause trees, trends and
  layer balance (``operators.metrics``, ``operators.history``, ``jobs.reports``,
  ``jobs.causes``).

``jobs`` holds one runnable function per query, ``sources`` the schemas, readers
and stores, and ``functions`` the column expressions (calendar, time parsing).

Every operator takes DataFrames and returns a DataFrame built from native Spark
expressions, so Catalyst can prune, push down and plan the whole chain at once.
"""

from wipflow.config import FabConfig, DEFAULT_CONFIG

__all__ = ["FabConfig", "DEFAULT_CONFIG"]
