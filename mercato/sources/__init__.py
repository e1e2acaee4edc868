"""Readers and writers: fixed-schema table reads, CSV/Parquet/JSON sinks and the
stores that keep fitted models and classifiers between jobs."""
