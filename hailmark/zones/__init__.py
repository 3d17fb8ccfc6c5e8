"""Demand and growth metrics for zones and routes."""
