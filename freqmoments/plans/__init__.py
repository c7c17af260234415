"""Ready-made jobs: each takes a session and the folder of tables (or an
export path) and returns a DataFrame."""
