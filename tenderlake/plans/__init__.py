"""Named jobs: each reads a data folder of recorded tables and returns a DataFrame."""
