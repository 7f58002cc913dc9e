"""Repair of file catalogs at scale on Spark.

Finds stored files whose names lack an extension, identifies each one's format
from its leading bytes, and produces a repaired catalog with a rename plan, a
reject report and outcome counts, as a one-pass batch job, in capped resumable
batches, across many requests at once, or on a stream of new catalog rows.
"""

__version__ = "0.1.0"
