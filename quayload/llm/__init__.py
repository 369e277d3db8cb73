"""Turn ingested documents and web pages into training data for language models.

Operators take DataFrames with ``doc_id`` and ``text``, or with ``page_id``, ``url`` and ``html``.
IDs may be duplicated or null. Multi-step operators checkpoint intermediate results as Parquet
tables under ``spark.checkpoint.dir``, so losing an executor reruns only its in-flight tasks.

Nothing else in the library depends on this package.
"""
