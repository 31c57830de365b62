"""Native Spark column expressions that are independent of the session time zone."""
