"""Persisted tables that are updated incrementally instead of being rebuilt.

Each class manages a table in a directory. `create` runs the initial load if the table does not
exist and must be called first. `apply` processes one batch of changes, and `read` returns the
table. Results are independent of batching and ordering, and every step is idempotent, so it can
be retried after a failure.
"""
