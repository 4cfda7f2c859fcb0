"""Jobs: plans that read the raw tables from a folder, run the operators and write results."""
