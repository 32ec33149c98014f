"""Building blocks for incremental jobs that can be stopped and resumed at any point."""
