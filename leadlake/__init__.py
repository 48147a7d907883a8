"""leadlake: a Spark-native medallion pipeline for a sales-funnel business.

Relational extracts land as Bronze runs, are cleaned and merged into Silver
snapshots, JSON feeds are parsed per delivered file and folded into current
snapshots, and Gold dimensions, facts and funnel metrics are built on top.
Every operator is a ``DataFrame -> DataFrame`` function; I/O sits at the edges.
"""

__version__ = "0.1.0"
