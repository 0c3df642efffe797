"""Text corpus preprocessing operators for LLM training. See README.md in this directory.

All operators take a DataFrame with an integer `doc_id` and a string `text`, and handle edge cases
consistently:

- Null text is treated as an empty string. Text is never truncated.
- Empty input produces an empty result with the usual output schema.
- Unreferenced columns are never read, so their names and null values have no effect.
- Row-level operators return a result for every row. Cross-document operators use
  `corpus.deduplicate_documents`, which removes duplicate rows and rows with a null ID.
  They scan their input multiple times, so it should be a materialized table.
"""
