"""DataFrame transformations for cleaning call records and computing metrics."""
