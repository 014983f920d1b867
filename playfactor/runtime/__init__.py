"""Runtime utilities shared by all jobs: size limits, concurrency, scratch storage and file system access."""
