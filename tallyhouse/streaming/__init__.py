"""Structured Streaming versions of the batch loads.

Late data is never dropped, so there are no watermarks, and every job produces the same tables regardless
of input order and batching. Unbounded state is stored in RocksDB or in a table.
"""
