"""Column expressions shared by the operators: dates, hour keys, draws and text clean-up."""
