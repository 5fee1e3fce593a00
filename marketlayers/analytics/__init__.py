"""Reports over the full snapshot history."""
