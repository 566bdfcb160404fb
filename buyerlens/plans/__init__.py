"""Jobs: compositions of operators that read a raw data folder and return a DataFrame."""
