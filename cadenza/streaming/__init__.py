"""Structured Streaming jobs over the store's arriving data.

Sources are folders where Parquet files of raw rows land in arrival order; each
job reads them with the declared schema, keeps its progress (and any state) in a
checkpoint folder, and writes every micro-batch to its own folder, named by the
batch id and overwritten if the batch is replayed after a failure, so each
batch lands exactly once.
"""
