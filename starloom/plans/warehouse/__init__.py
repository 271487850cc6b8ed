"""Dimensional warehouse: extracts, dimensions, facts, loads and the star report."""
