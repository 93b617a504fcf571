"""Incremental jobs on Structured Streaming.

Arrivals are read as file streams (new listing files of the upload folder,
new ledger files), so the checkpoint records which inputs were processed.
Every micro-batch is one commit under its batch id, or replaces what an earlier
attempt wrote, which makes ``foreachBatch`` replays harmless.  There is no watermark: an old statement or a late ledger row is
processed whenever it arrives.
"""
