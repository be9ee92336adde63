"""Reports, risk features, statistics, models and web-listing jobs."""
