"""Domain jobs as ``DataFrame -> DataFrame`` functions."""
