"""Predefined queries over a fleet's dataset directory, each a function of ``(spark, data_dir)``.

Queries only compose sources, operators, models and jobs. Those that write data accept an ``output``
location, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
