"""Structured Streaming jobs: landing-line ingest, incremental validation, request scoring.

Each job is a ``foreachBatch`` sink that writes the outputs of micro-batch N
into folders named for N, replacing whatever an earlier attempt of the same
batch left. Together with the query checkpoint this gives exactly-once output
across stops and restarts: a batch that is replayed rewrites the same folders,
and work already committed by earlier batches is excluded by key.
"""
