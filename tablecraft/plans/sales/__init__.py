"""Retail order lines: merging store files, revenue breakdowns and market basket analysis."""
