"""Row-level rules, written as Spark SQL expressions so that they compose and benefit from code generation."""
