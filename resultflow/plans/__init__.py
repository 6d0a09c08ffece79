"""End-to-end jobs: the incremental load of a result folder into the store."""
