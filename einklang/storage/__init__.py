"""Storage for job output: scratch space, tables with atomic commits and the catalog."""
