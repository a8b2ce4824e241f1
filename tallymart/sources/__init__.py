"""Read raw extracts and track the source order of their rows."""
