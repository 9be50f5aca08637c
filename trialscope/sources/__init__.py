"""Reading the registry's tables and landed documents, and writing results."""
