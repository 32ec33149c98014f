"""Publishing reports built from two delimited text files."""
