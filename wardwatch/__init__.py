"""wardwatch: health-event analytics on Spark.

The package decodes and routes raw health-event messages, keeps the stored
event table, builds the dashboard reports, trains and applies the anomaly
classifier, and runs the same logic incrementally with Structured Streaming.

Layout:
  sources/    readers and writers for tables, topics and files
  functions/  column expressions shared by the jobs (JSON decoding, time
              parsing, calendar features, map styling)
  operators/  DataFrame -> DataFrame building blocks
  plans/      whole jobs and report queries over a data folder
  streaming/  micro-batch versions of ingest, reports and scoring
"""
