"""Plan partition counts, session settings and maintenance from data volumes and file listings."""
