"""I/O for input tables, incoming CSV files, stored releases, the catalog and scratch space."""
