"""Analysis of which film features correlate with high gross revenue."""
