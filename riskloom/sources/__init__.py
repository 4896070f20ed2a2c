"""Reading raw tables and writing the layered stores."""
