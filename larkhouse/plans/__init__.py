"""Fleet models and reports as DataFrame transformations. ``jobs`` writes their results."""
