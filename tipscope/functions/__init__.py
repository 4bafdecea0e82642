"""Column expressions that use only Spark built-ins and return the same results with ANSI mode on or off."""
