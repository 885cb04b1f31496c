"""Column expressions. All use Spark built-ins and are independent of time zone and ANSI settings."""
