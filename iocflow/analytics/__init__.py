"""Reports on feeds, history and logs. Each report takes DataFrames and returns a DataFrame."""
