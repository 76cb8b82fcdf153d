"""Jobs composed from the operators: ingestion, the analysis jobs and the named queries."""
