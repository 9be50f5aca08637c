"""DataFrame operators of the registry jobs."""
