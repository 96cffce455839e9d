"""I/O for job inputs, outputs, intermediate tables and state."""
