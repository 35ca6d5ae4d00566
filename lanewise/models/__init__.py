"""The silver and gold models, defined as DataFrame transformations."""
