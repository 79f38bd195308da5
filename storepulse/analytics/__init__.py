"""DataFrame transformations for analyzing the raw review log and app catalog."""
