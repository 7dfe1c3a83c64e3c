"""Column expressions for statuses, row validation, integer parsing and costs."""
