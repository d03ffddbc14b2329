"""Query plans: whole jobs over the service's tables, as DataFrames."""
