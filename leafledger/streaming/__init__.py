"""Streaming validation and incrementally updated reports.

Records can arrive years late and must still be included, so no watermark could safely evict Spark's
streaming state. Each micro-batch is instead merged with the stored output, which has to contain the
same data anyway. Every stream keeps its checkpoint alongside its output and resumes from it with
exactly-once semantics.
"""
