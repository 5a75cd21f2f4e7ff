"""Load jobs that each clean a raw feed into a typed warehouse table."""
