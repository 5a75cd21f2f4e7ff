"""Column expressions for the feeds' text, timestamp and filename conventions."""
