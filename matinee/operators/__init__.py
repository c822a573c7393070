"""DataFrame transformations used to build models and jobs."""
