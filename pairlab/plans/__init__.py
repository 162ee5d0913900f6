"""Jobs of ``(spark, tables_dir)``: read the tables, run the operators, write side outputs.

Each job returns its main result as a DataFrame.  Side outputs (rejects, written files,
checkpoint tables) go to a fresh folder under the session's ``spark.checkpoint.dir``.
"""
