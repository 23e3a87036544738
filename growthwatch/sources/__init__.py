"""sources of growthwatch."""
