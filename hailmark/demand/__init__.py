"""Demand reports covering both served and unserved ride requests."""
