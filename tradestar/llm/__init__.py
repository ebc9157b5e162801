"""Operations of a training-data pipeline: cleaning, selecting, mixing and packing text corpora.

Every module holds one operator with a general interface over DataFrames;
``jobs`` applies them to the tables of a data folder.
"""
