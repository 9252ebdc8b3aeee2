"""Map layers and tree proximity queries."""
