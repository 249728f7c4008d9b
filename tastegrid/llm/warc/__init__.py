"""Reading and writing web archives (WARC 1.1, ISO 28500) with Spark."""
