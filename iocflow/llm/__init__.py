"""LLM training data preparation: filtering, deduplication, sanitization and tokenization.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise:

* texts are processed in full, and null text is treated as an empty string;
* each input row produces one output row, including duplicate rows and rows with a null ID;
* other columns are never read, regardless of their names, and filters pass them through unchanged;
* an empty input produces an empty result with the same output schema.

Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
rerunning its in-flight tasks. Nothing else in the library imports this package.
"""
