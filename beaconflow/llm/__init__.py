"""Preparing text corpora for language-model training: archives, filters, extraction,
duplicate removal, quality, mixing and packing. Each module is one operation over
DataFrames; ``jobs`` applies them to the tables of a data folder."""
