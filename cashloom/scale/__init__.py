"""Joins, windows, row numbering and graph traversals that stay parallel under heavy key skew."""
