"""Identity resolution across phone numbers and name variants."""
