"""Dense linear algebra kernels that tasks run on one size-bounded Arrow batch at a time."""
