"""Column expressions that use only built-ins and are independent of session time zone and locale."""
