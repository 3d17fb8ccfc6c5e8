"""Wait time and demand models trained on historical trips."""
