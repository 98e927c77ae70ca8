"""Session analytics for play logs on Apache Spark.

The package splits each listener's plays into sessions at idle gaps, ranks the
longest sessions and the tracks played most within them, and offers the
surrounding cleaning, quality, profile, streaming and discovery jobs. Every job
is a DataFrame plan built from Spark's own expressions.
"""

__all__ = ["session"]
