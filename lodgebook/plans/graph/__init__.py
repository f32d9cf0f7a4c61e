"""The guest-to-room graph and traversal-based analytics."""
