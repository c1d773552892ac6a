"""Column-level functions: money text, join dates and report sentences."""
