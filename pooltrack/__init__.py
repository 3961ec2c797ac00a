"""Pooled-fund financing analytics on Spark.

The package turns landed contribution, project, global-fund and allocation
feeds into donor summaries, country crosswalks, chart- and map-ready
datasets and partitioned report bundles. Every operator is a lazy
``DataFrame -> DataFrame`` transformation; only the sinks in
:mod:`pooltrack.sources` trigger writes.
"""

from pooltrack.config import RunConfig, DEFAULT_CONFIG

__all__ = ["RunConfig", "DEFAULT_CONFIG"]
