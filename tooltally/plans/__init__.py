"""Ready-made reports taking (spark, landed_folder, ...), with reference SQL
for each in the matching *_sql module."""
