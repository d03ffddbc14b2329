"""Structured Streaming jobs over arriving readings and store points.

`readings` holds the jobs whose output is a keyed table kept current from
the latest revision of each reading (validation, scoring, lag features);
`stateful` holds the jobs that maintain sums over revised keys (hourly
totals, incremental least squares, model refresh).  Outputs are change logs
(see `changelog`) resolved on read.
"""
