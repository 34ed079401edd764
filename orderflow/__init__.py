"""orderflow: order validation and enrichment on Spark DataFrames and Structured Streaming.

The library checks submitted orders (details, fraud by spending session, stock
reservation), combines the verdicts into order decisions, pairs orders with
payments, enriches orders with customer records, and moves records between the
typed tables and their keyed wire format.

Every operator is a function from DataFrames to DataFrames; the same operators
serve historical tables (batch) and live logs (streaming jobs in
``orderflow.streaming``).
"""

from orderflow.session import build_session, work_root

__all__ = ["build_session", "work_root"]
