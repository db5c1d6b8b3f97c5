"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator with its own general interface, and a job that
applies it to the tables of a folder.
"""
