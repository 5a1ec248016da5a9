"""Structured Streaming over monthly files landing in a folder.

The file source remembers which files it has processed in its checkpoint,
so a restarted query picks up where it stopped.  Outputs are written from
``foreachBatch`` keyed by the micro-batch id, so a batch replayed after a
failure replaces its own output instead of adding to it.
"""
