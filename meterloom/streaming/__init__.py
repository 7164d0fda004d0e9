"""Streaming jobs over incoming Parquet files. Each job has ``start`` to run it and ``read`` to load its output.

No job uses a watermark, because readings can arrive weeks late and must not be dropped. Results whose key
space does not grow over time (reports, meters, days) use Spark streaming aggregations. The others
(timestamps, windows) would cause unbounded state store growth, so their output table serves as their state
and each micro-batch is merged into the affected partitions.
"""
