"""NumPy steps that tasks apply to bounded slices of text."""
