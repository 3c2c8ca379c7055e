"""Group linked documents into equivalence classes using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assaymill.operators.components import connected_components
from assaymill.operators.joins import Lookup
from assaymill.sources.scratch import keeping_last_table, materialize


def assign_class_ids(edges: DataFrame) -> Lookup:
    """Map each ``node`` in ``edges`` to ``class_id``, the smallest node in its connected component.

    ``edges`` has two bigint columns, one for each endpoint.
    """
    with keeping_last_table(edges.sparkSession):
        nodes = materialize(connected_components(edges).rows, "components")
        class_ids = Lookup.of(
            nodes.groupBy("component").agg(F.min("node").alias("class_id"))
        )
        return Lookup.of(
            class_ids.attach(nodes, ["component"], "node").drop("component")
        )
