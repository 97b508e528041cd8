"""DataFrame-to-DataFrame steps of the load and mart jobs."""
