"""mirrorlog: change-data-capture replication on Spark.

Lands the change topics of a log-based capture connector, decodes their JSON
envelopes, and keeps typed current-state tables equal to their source through
a first load, incremental merges and full rebuilds, with reports on the feed.
"""

__version__ = "0.1.0"
