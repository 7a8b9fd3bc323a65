"""Storage for intermediate results and output tables."""
