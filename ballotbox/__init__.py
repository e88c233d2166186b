"""ballotbox: election analytics on Spark DataFrames and Structured Streaming.

The library turns fetched person profiles into a voter roll and a candidate
roster, validates and admits ballots (one vote per voter), keeps restartable
running totals per candidate and per state from the vote topic, and reports
the standings.  Every operator is a function from DataFrames to a DataFrame;
jobs in :mod:`ballotbox.streaming` and :mod:`ballotbox.plans` wire them to
tables and topics.
"""

__all__ = ["schemas", "session"]
