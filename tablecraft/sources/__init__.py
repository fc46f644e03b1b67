"""Input readers with declared schemas, and output writers that are safe to interrupt and rerun."""
