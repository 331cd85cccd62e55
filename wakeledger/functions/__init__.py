"""Column expressions that are independent of the session time zone and never raise on bad text."""
