"""Training-data operators over document tables.

Each module holds one operator with its own general interface, and the query
function of ``(spark, folder)`` that applies it to a whole document table.
"""
