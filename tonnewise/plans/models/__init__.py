"""Models trained on the indicators and the inventory."""
