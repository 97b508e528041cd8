"""Training-data operators: cleaning, de-duplicating, scoring and packing text corpora.

Each module holds one operator with a general interface, and a query function of
``(spark, base_dir)`` that applies it to a whole stored table.
"""
