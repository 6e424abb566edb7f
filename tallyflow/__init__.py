"""tallyflow: fault-tolerant counter analytics on Spark.

Decodes JSON counter messages without failing on bad input, sums them per
user in tumbling windows, routes input lines to success and dead-letter
folders, and answers monitoring questions over counters, job status and
output files.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark SQL expressions, so the same code serves batch and streaming input.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
