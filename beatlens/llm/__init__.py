"""Operations that prepare large text corpora for training language models.

Every operator takes and returns DataFrames. Each module also holds a job of
``(spark, data_dir)`` that applies its operator to a whole table.
"""
