"""Distributed connected components for graphs of any size and topology."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, collect_set, transform, xxhash64

from tilekin.functions.arrow import coalesce_batches
from tilekin.operators.skew import skew_join
from tilekin.session import materialize_as_table

_CONTRACTION_BLOCK_ROWS = 200_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a `component`, the id of one of its members.

    Each task contracts its local edges into stars. A node that appears in several stars connects their
    roots, so the next iteration contracts a smaller graph of roots, until no roots are connected.
    A task emits each node only once per block of edges, which keeps high-degree nodes from becoming hot keys.
    Roots are chosen by hash, so even a path of n nodes takes only about log n iterations.
    """
    stars = _contract_edges(
        edges.select(col("b").alias("node"), array("a").alias("parents"))
    )
    levels = []
    while not levels or not stars.isEmpty():
        parents = stars.groupBy("node").agg(collect_set("root").alias("parents"))
        contracted = materialize_as_table(
            _contract_edges(parents).filter("listed OR tied")
        )
        levels.append(contracted.filter("listed").select("node", "root"))
        stars = contracted.filter("tied")

    labels = levels.pop()
    for level in reversed(levels):
        resolved = skew_join(level, labels.toDF("root", "above"), "root", "left")
        labels = materialize_as_table(
            resolved.selectExpr("node", "nvl(above, root) AS root")
        )
    return labels.toDF("node", "component")


def _contract_edges(adjacency: DataFrame) -> DataFrame:
    """Within each block of rows, map every `node` and its `parents` to one parent chosen as the `root`.

    `listed` flags nodes that had their own input row. `tied` flags parents connected to another parent.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in coalesce_batches(batches, _CONTRACTION_BLOCK_ROWS):
            encoded = pa.concat_arrays(
                [block["node"], block["parents"].flatten()]
            ).dictionary_encode()
            nodes, parents = np.split(encoded.indices.to_numpy(), [block.num_rows])
            children = nodes[pc.list_parent_indices(block["parents"]).to_numpy()]
            num_nodes = len(encoded.dictionary)
            labels = min_reachable_index(np.stack([children, parents]), num_nodes)

            sorted_parents = parents[np.argsort(block["ranks"].flatten().to_numpy())]
            unique_labels, first_indices = np.unique(
                labels[sorted_parents], return_index=True
            )
            roots = sorted_parents[first_indices][
                np.searchsorted(unique_labels, labels)
            ]
            is_parent = np.bincount(parents, minlength=num_nodes) > 0
            yield pa.record_batch(
                {
                    "node": encoded.dictionary,
                    "root": encoded.dictionary.take(roots),
                    "listed": np.bincount(nodes, minlength=num_nodes) > 0,
                    "tied": is_parent & (np.bincount(labels, is_parent)[labels] > 1),
                }
            )

    id_type = adjacency.schema["node"].dataType.simpleString()
    ranked = adjacency.withColumn(
        "ranks", transform("parents", lambda parent: xxhash64(parent))
    )
    return ranked.mapInArrow(
        contract_partition,
        f"node {id_type}, root {id_type}, listed boolean, tied boolean",
    )


def min_reachable_index(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index reachable from each node. Each column of `edges` is one edge."""
    labels = np.arange(num_nodes)
    while np.any(labels[edges[0]] != labels[edges[1]]):
        np.minimum.at(labels, labels[edges].max(axis=0), labels[edges].min(axis=0))
        while np.any(labels != labels[labels]):
            labels = labels[labels]
    return labels
