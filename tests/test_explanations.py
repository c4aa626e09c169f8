"""Tests for feature contributions, using hand-built trees."""

from spotband.learning.trees import group_nodes_into_trees
from spotband.plans import explanations
from spotband.sources.tables import create_local_dataframe

NODE_SCHEMA = "label int, round int, node int, feature int, threshold double, left int, right int, value double"


def test_computes_feature_contributions_without_shuffle(spark, capsys):
    nodes = [
        (2, 0, 0, 0, 1.0, 1, 2, 0.5),
        (2, 0, 1, -1, None, -1, -1, -1.0),
        (2, 0, 2, 2, 4.0, 3, 4, 1.0),
        (2, 0, 3, -1, None, -1, -1, 0.75),
        (2, 0, 4, -1, None, -1, -1, 3.0),
        (2, 1, 0, -1, None, -1, -1, 9.0),
    ]
    trees_df = group_nodes_into_trees(create_local_dataframe(spark, nodes, NODE_SCHEMA))
    features_df = spark.range(1, 4, numPartitions=2).selectExpr(
        "id", "array(id * 1d, 7d, id * 2d) AS `values`"
    )
    contributions_df = explanations._add_feature_contributions(
        features_df, trees_df
    ).select("credits", "total")
    assert contributions_df.collect() == [
        ([-3, 0, 0], -3),
        ([1, 0, -0.5], 0.5),
        ([1, 0, 4], 5),
    ]
    contributions_df.explain()
    assert "Exchange" not in capsys.readouterr().out
    assert [
        row.credits
        for row in explanations._add_feature_contributions(
            features_df, trees_df.limit(0)
        ).collect()
    ] == [[0, 0, 0]] * 3
