"""Reports on a people table in a relational database."""
