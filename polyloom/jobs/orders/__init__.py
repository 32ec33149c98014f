"""Import, range partitioning and counts for a collection of nested JSON order documents."""
