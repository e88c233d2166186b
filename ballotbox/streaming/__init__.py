"""Structured Streaming jobs: the live tally, the ballot intake and voter-topic compaction."""
