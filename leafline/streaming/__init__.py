"""Structured Streaming jobs that incrementally update tables as data arrives.

Files can arrive years late and must never be dropped, so no job uses a watermark. Small aggregations
keep their state in Spark's state store. When the state is as large as the data, the output table
serves as the state, and each micro-batch is merged into the affected partitions.
"""
