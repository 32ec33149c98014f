"""The album warehouse: a validated staging table, live views over it, and incremental maintenance."""
