"""Text operations for language-model training data.

Each module holds one operator with a general interface, and the job that
applies it to the ``documents`` or ``pages`` table of a folder.
"""
