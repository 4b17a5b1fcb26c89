"""Reading, publishing and exporting the platform's tables."""
