"""Structured Streaming jobs over delivered incident updates.

A delivery lands as a folder of Parquet files and is announced, once complete,
by a small text file holding the folder's path. Each job streams the
announcements, one delivery per micro-batch by default, in order of arrival,
and keeps its progress in a checkpoint folder, so a stopped job resumes where
it left off.

Each micro-batch is processed by a ``foreachBatch`` function whose writes are
idempotent: a batch replayed after a failure overwrites the output partition of
its own number. Ids seen before are found through an index, of which a delivery
reads only the parts in which its ids may lie. Within a batch, rows are ordered by (received_at, batch_id,
batch_line), so results do not depend on how rows were split into files.
"""
