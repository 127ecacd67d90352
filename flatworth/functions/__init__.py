"""Column expressions that use only Spark SQL built-ins and behave the same with ANSI mode on or off."""
