"""rillet: keyed event-log analytics on Spark.

Retail purchase, market-data and text topic logs are read as DataFrames
(batch replays or Structured Streaming), decoded, masked, routed, joined and
aggregated with Spark's own operators. Every job is a function from
DataFrames to DataFrames so that Catalyst plans the whole pipeline.
"""

__version__ = "0.1.0"
