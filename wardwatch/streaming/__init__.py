"""Structured Streaming jobs: ingest, live reports and continuous scoring.

Each job is a streaming query whose micro-batches are handled in
``foreachBatch``. Every output a batch writes goes to a partition named after
the batch id and replaces only that partition, so a batch that is run again
after a failure leaves exactly one copy. Progress is kept in the query's
checkpoint folder, so a restarted job continues where it stopped.
"""
