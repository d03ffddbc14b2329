"""Distributed operators: grouped least squares, elastic net, sequences, quantiles."""
