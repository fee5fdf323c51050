"""Refresh of the analytics layer when new raw files land.

The source system recomputes every derived table when new data arrives;
:func:`partlife.streaming.refresh.start_refresh` does the same with
Structured Streaming: a file source watches a landing folder, and each
micro-batch of new journey rows is appended to the stored raw table and
triggers one rebuild of the stored analytics layer.
"""
