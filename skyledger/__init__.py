"""skyledger: weather observation analytics on Apache Spark.

Raw API responses (bronze) are validated and flattened into a typed observation
history (silver), from which daily, hourly and per-observation summary tables
(gold) and further analytics are computed. Every job is a DataFrame plan, so
Catalyst and adaptive execution choose the physical strategy.
"""

__version__ = "0.1.0"
