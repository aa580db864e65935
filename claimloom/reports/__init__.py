"""Analytical reports on the warehouse datasets. Each returns a DataFrame without publishing it."""
