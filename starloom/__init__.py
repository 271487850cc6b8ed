"""starloom: dimensional-warehouse, organisation-analytics and data-quality jobs on Spark.

Every job is a composition of Spark DataFrame operations: extracts flatten
normalised sources, slowly changing dimensions keep stable surrogate keys,
fact loads replace whole days, and reports run ranks and running aggregates
that stay distributed even when one group holds a large share of the rows.
"""

__version__ = "0.1.0"
