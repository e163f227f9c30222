"""sheetwise: validated, incremental loading of order sheets into a star schema on Spark.

Received order sheets are staged as DataFrames, checked against declarative quality
rules, and loaded into one fact table and three dimensions (type 2 delivery, type 1
product, type 0 payment). Every operator is a DataFrame-to-DataFrame function, so the
whole load is planned by Catalyst and runs distributed.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
