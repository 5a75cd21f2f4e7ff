"""Output storage: warehouse tables, documents, SQL databases and scratch space."""
