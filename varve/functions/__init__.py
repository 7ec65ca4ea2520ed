"""Column expressions and type rules shared by the jobs. All expressions run in the JVM."""
