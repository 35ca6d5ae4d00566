"""Jobs that keep a warehouse up to date: builds, incremental runs and repairs."""
