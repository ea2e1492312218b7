"""Complete analyses: functions of (spark, data_dir) returning DataFrames,
and job runners that persist tables and result documents."""
