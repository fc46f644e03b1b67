"""Pipelines for daily case, death and vaccination data by location."""
