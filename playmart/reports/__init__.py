"""Reports on listening activity and behaviour."""
