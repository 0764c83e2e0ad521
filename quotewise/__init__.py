"""quotewise: crypto-asset market data pipelines on Apache Spark.

Endpoint responses become topic messages, messages become typed staging
tables (batch or Structured Streaming), staging tables join into a wide
market table, and the wide table feeds a star schema of three dimensions
and a market fact. Around that chain sit data-quality checks, latest-state
and time-series analytics, all written as DataFrame functions.
"""

__all__ = ["feeds", "session"]
