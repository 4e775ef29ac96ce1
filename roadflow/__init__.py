"""roadflow: road-camera analytics on Apache Spark.

Turns number-plate reads and a section list into passages, travel times,
speeds and traffic counts, as composable DataFrame functions that run in
batch and in Structured Streaming.
"""

__version__ = "0.1.0"
