"""Graph algorithms on edge tables with the columns ``src``, ``dst`` and, for weighted algorithms, ``weight``.

``by`` lists the columns that identify each graph in a table, such as the date; all graphs are processed in the
same Spark jobs. Iterative algorithms run until convergence and materialize their state on every iteration.
"""
