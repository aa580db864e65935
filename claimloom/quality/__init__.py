"""Data quality: the warehouse's test suite, reconciliations, and profiles of the raw input."""
