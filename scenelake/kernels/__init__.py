"""NumPy kernels that Spark tasks apply to one bounded Arrow batch at a time."""
