"""Reports on call traffic and call outcomes."""
