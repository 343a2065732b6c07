"""Low-cost approximate checks based on bounded-size sketches, to run before or instead of a full reconciliation."""
