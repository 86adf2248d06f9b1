"""Column expressions: text cleaning, message fields and vector math.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside the JVM (most of it inside whole-stage code generation).
"""
