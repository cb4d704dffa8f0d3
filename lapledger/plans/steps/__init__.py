"""Individual load, build and report steps, for tracing the lineage of a result."""
