"""End-to-end jobs of the shop: each takes DataFrames (or a folder of tables) and returns a report or table."""
