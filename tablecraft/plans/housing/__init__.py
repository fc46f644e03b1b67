"""Cleaning, data quality audits and market statistics for property sales."""
