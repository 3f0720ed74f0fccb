"""Structured Streaming jobs over the event and counts topics.

Jobs write through ``foreachBatch`` into one folder per micro-batch id. A
batch retried after a failure finds its folder complete and skips it, or
finds it partial and rewrites it, so every batch lands exactly once; the
checkpoint makes a restarted job resume after the last committed batch.
"""
