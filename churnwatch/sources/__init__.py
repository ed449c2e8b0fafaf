"""Reading source tables and CSV files, and writing workspace tables."""
