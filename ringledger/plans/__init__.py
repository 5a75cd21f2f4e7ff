"""End-to-end pipelines that chain several loads and reports."""
