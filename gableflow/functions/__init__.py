"""Column expressions composed of Spark built-ins. None of them raise on malformed data, even in ANSI mode."""
