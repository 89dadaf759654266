"""Column builders: each returns a Spark ``Column`` that runs inside whole-stage codegen."""
