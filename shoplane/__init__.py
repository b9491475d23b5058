"""shoplane: Spark jobs for a shop-event feed.

The library turns raw wire lines, landed events and JSON attribute documents
into typed tables, reports and durable datasets, in batch and in Structured
Streaming, with the same column expressions on both paths.

Layout:
    sources/    table and stream readers, seeded synthetic events, id ranges
    functions/  column expressions: wire codec, cents rounding, seeded hashes, JSON fields
    operators/  DataFrame -> DataFrame building blocks: numbering, materialising,
                sampling, layout writes and audits, keyed merges
    plans/      ready-made jobs over the shop tables, each taking (spark, data_dir)
    streaming/  Structured Streaming jobs over the line feed and attribute documents
"""

__version__ = "0.1.0"
