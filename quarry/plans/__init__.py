"""The named jobs, one module per domain; each job is ``job(spark, data_dir, **options)``."""
