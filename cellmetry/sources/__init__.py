"""Reading raw data and storing stage tables and published datasets."""
