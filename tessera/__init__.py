"""tessera: MapReduce-style data jobs expressed as Spark DataFrame plans.

The package groups its code the way a data team would look for it:

* ``sources``   - readers and writers for the text formats the jobs exchange
                  (lines, header CSV, tagged sets and tables, matrices, link
                  matrices, adjacency lists, stripes, points).
* ``functions`` - column expressions shared by many jobs (tokenisers, strict
                  number/money/date/fraction typing).
* ``operators`` - DataFrame-in, DataFrame-out building blocks: relational
                  algebra, text counting and lemmatising, sparse linear
                  algebra, PageRank and reachability, k-means, piping through
                  outside programs, sketches.
* ``plans``     - the named jobs: each reads its input tables from a folder
                  and returns the result as a DataFrame.
* ``streaming`` - Structured Streaming versions of the corpus jobs and the
                  upsert (merge by key) tables they maintain.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
