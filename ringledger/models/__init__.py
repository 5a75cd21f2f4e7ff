"""Models trained on the call and message tables."""
