"""Query patterns that stay parallel under key skew: lookups, ordering, graphs and staging."""
