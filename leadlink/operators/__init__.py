"""DataFrame transformations used as the building blocks of jobs."""
