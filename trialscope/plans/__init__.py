"""Jobs: each reads the named tables from a folder and returns its answer."""
