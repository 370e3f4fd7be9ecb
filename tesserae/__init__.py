"""tesserae: text, table and chat-event analytics on Spark.

The package loads tables (CSV, JSON arrays, JDBC, plain text), queries them
with Spark SQL, turns text into hashed character-bigram features, trains and
stores k-means models, and runs Structured Streaming jobs that archive raw
chat events and label live messages with their nearest cluster.

Modules:

* ``tesserae.sources``   -- readers for files, databases and event streams
* ``tesserae.functions`` -- column expressions (bigrams, hashing, JSON events)
* ``tesserae.operators`` -- DataFrame-to-DataFrame operators
* ``tesserae.streaming`` -- micro-batch sinks and streaming pipelines
* ``tesserae.plans``     -- ready-made jobs over the workspace tables
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
