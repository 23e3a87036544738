"""streaming of growthwatch."""
