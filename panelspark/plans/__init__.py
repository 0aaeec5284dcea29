"""Jobs over a folder of source tables: each takes ``(spark, source_dir)``.

Jobs read the raw tables, build the clean panel and clean forecasts on the
way, and return a DataFrame; jobs that store tables write them under the
session's shared result folder and return what was stored.
"""
