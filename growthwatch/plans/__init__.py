"""plans of growthwatch."""
