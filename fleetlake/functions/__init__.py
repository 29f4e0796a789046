"""Column expressions shared by the operators: the JSON codec and positions."""
