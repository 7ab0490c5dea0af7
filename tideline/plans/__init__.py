"""Jobs: each binds the tables of a data folder to operators and returns a DataFrame."""
