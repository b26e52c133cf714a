"""Query plans: one function per job, reading tables from a folder."""
