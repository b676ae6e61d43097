"""Named jobs: each reads the tables at a location, runs operators with their default parameters
and returns the answer as a DataFrame."""
