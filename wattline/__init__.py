"""wattline: regression modelling for energy time series on Apache Spark.

The library reads uploaded delimited files, meter readings and time-series
store points, validates and prepares them, fits least-squares and
elastic-net models per submission or per meter, scores tables with them and
exports the results.  All work is expressed as DataFrame jobs so that Spark
plans, partitions and shuffles it; only small per-group statistics are ever
solved in Python, inside grouped tasks.
"""

__version__ = "0.1.0"
