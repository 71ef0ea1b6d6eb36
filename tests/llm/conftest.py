from hypothesis import settings

# Disable deadlines: the first example may have to import Arrow's kernels, and Spark threads compete for CPU.
settings.register_profile("untimed", deadline=None, database=None)
settings.load_profile("untimed")
