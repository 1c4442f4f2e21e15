"""Components of cell graphs, long chains included."""

from pyspark.sql import functions as F

from salescope.operators.outliers import cell_components


def test_long_chain_and_single_cells(spark):
    chain = [(i * 7 % 101 + 1, (i + 1) * 7 % 101 + 1) for i in range(99)]  # one path through 100 cells in mixed order
    edges = spark.createDataFrame([*chain, *((b, a) for a, b in chain), (500, 501), (501, 500)], "src long, dst long")
    cells = edges.select(F.col("src").alias("cell")).distinct().union(spark.createDataFrame([(900,)], "cell long"))
    got = {r.cell: r.label for r in cell_components(edges, cells).collect()}
    low = min(min(pair) for pair in chain)
    assert got == {**{c: low for pair in chain for c in pair}, 500: 500, 501: 500, 900: 900}
