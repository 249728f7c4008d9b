"""NumPy kernels that a task runs on one bounded block of rows after Spark has partitioned the data."""
