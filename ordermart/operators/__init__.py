"""DataFrame -> DataFrame transforms over order lines."""
