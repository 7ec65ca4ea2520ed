"""Text preprocessing for LLM training: extraction, filtering, deduplication, tokenisation and sequence packing.

Operators take documents as a DataFrame with a ``text`` column and, where rows refer to each other, an integer
``doc_id``. All operators follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD. Text is never truncated.
- An empty input produces an empty result with the usual schema.
- Added columns overwrite input columns of the same name. All other columns are passed through.
- Results do not depend on row order, partitioning or the current time, so task retries are deterministic.
- Intermediate tables are written to ``spark.checkpoint.dir``, and results are read lazily from there.
"""
