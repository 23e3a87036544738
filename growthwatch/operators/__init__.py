"""operators of growthwatch."""
