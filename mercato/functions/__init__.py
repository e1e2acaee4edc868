"""Column expressions: scalar functions built from Spark SQL built-ins, so they stay
inside whole-stage code generation."""
