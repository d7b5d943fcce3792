"""End-to-end flows: the snapshot job, the graph job and the query entry points."""
