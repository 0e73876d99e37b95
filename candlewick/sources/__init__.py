"""Data sources and sinks: input files, the tick topic and stored tables."""
