"""Reports, counts, daily statistics and data-quality checks over the crime tables."""
