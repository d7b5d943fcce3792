"""DataFrame -> DataFrame operators of the snapshot and graph jobs."""
