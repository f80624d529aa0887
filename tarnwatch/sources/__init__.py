"""Reading raw tables and landing files, normalising them, and writing results."""
