"""Jobs: each reads the tables of one folder and returns its result as a DataFrame.

Every job takes ``(spark, tables_dir)``; jobs that write take an optional output
folder and otherwise use a fresh folder under the session's checkpoint root.
Jobs apply ``rollcall.session.RECOMMENDED_CONF`` for settings the application did
not fix at launch.
"""
