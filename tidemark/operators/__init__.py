"""DataFrame-to-DataFrame steps; every one is a Spark plan, none collects rows."""
