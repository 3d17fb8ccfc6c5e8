"""Market size and market share by company."""
