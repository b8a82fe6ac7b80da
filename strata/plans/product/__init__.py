"""Product analytics over the feed and messenger event logs."""
