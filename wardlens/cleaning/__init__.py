"""Type conversion, quality flags and record linkage for raw data. Cleaning never drops, merges or adds rows."""
