"""Column-level helpers: each function returns a ``Column`` built from
Spark's built-in expressions, so everything stays inside whole-stage codegen."""
