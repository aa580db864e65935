"""Sources and sinks: raw tables, input text files, published tables and scratch storage."""
