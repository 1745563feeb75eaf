"""Reading source tables, landing saved search pages and appending them to bronze."""
