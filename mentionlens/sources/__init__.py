"""Reading and writing tables, landed search pages and the calendar."""
