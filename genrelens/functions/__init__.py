"""Column builders: small Spark SQL expressions the operators are made of."""
