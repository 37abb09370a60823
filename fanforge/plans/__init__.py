"""Plans: ready-to-run queries and jobs over a data folder, and the storage they write."""
