"""Play-time counting, limit checks and play analytics on Apache Spark."""

from playtally.rules import Limits

__all__ = ["Limits"]
