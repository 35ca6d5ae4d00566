"""Named metrics over the gold tables, at any grain."""
