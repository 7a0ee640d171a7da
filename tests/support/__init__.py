"""Shared test helpers. All names, addresses and amounts are synthetic."""
