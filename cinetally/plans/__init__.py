"""The main batch job: load an export, derive two tables, then publish and validate all four."""
