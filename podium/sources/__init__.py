"""Reading roster data: Parquet tables, roster text and CSV files, key/value
text, and cutting raw lines into fields."""
