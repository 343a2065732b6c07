"""Core reconciliation logic: extract from both systems, compare references, and publish and persist the results."""
