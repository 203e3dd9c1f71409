"""Incremental jobs over the upload stream.

Uploads arrive as files; each job reads them with Structured Streaming and
writes through ``foreachBatch``.  A batch's output goes to a partition named
after its batch id and is written with dynamic overwrite, so a batch replayed
after a stop replaces its own output instead of adding to it.  Repeats of an
upload already handled are found in the sink itself (pruned to the dates the
batch touches) rather than in streaming state, so late uploads are never
dropped and no state grows with the number of uploads.
"""
