"""Build Merkle trees with time-forward processing (Chiang et al., "External-Memory Graph Algorithms", 1995).

Nodes are visited in label order and pass data to later nodes through a priority queue keyed by the recipient's
label, which avoids random lookups. A forward sweep sends digests to parents, and a backward sweep sends each child
the part of its inclusion proof that lies above it.

The queue lives in external storage, ordered by (band, tree, tile, height, index). A *band* is a range of consecutive
tree levels, and a *tile* is the subtree within a band rooted at one of its top-level nodes. Messages are persisted
in the shared directory until their band is processed, Spark sorts them by tile, and only the current tile's messages
are held in a heap. Tiles in the same band are independent, so they are processed in parallel.
"""

import heapq
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rolewatch.session import stored
from rolewatch.sources import files

# One entry per level, from leaf to root: the concatenated hex digests of the left and right siblings.
PROOF_SCHEMA = "ARRAY<STRUCT<before: STRING, after: STRING>>"

# ``size`` is the node count at this node's level of the tree; ``height`` is its level within the band.
_NODE_COLUMNS = ["tree", "height", "index", "size", "digest"]
_FROM_PARENT = -1

Label = tuple[int, int]


class MessageQueue:
    """Priority queue of (recipient label, sender index, content) messages for one tile."""

    def __init__(self, messages: Iterable[tuple[Label, int, object]]):
        self._heap = list(messages)
        heapq.heapify(self._heap)

    def send(self, label: Label, sender: int, content: object) -> None:
        """Enqueue a message for a node that has not been visited yet."""
        heapq.heappush(self._heap, (label, sender, content))

    def __iter__(self) -> Iterator[tuple[Label, list]]:
        """Drain the queue in label order, yielding each label with its messages sorted by sender."""
        while self._heap:
            label, inbox = self._heap[0][0], []
            while self._heap and self._heap[0][0] == label:
                inbox.append(heapq.heappop(self._heap)[2])
            yield label, inbox


@dataclass(frozen=True)
class TileShape:
    """Maximum children per node and levels per band. A tile has at most ``fan_out ** band_levels`` inputs."""

    fan_out: int = 16
    band_levels: int = 2

    def __post_init__(self):
        if self.fan_out < 2 or self.band_levels < 1:
            raise ValueError(
                "A tree needs a fan-out of at least 2 and bands of at least one level"
            )

    def sweep_up(self, tile: pa.Table) -> pa.Table:
        """Compute the ancestors of a tile's inputs. The only node on a level is the root and propagates unchanged."""
        tree = tile["tree"][0].as_py()
        n_inputs = tile["size"][0].as_py()
        sizes = [
            -(-n_inputs // self.fan_out**height)
            for height in range(self.band_levels + 1)
        ]
        inputs = zip(tile["index"].to_pylist(), tile["digest"].to_pylist(), strict=True)
        queue = MessageQueue(
            ((1, index // self.fan_out), index, digest) for index, digest in inputs
        )
        nodes = []
        for (height, index), children in queue:
            digest = (
                sha256("".join(children).encode()).hexdigest()
                if sizes[height - 1] > 1
                else children[0]
            )
            nodes.append(
                dict(
                    zip(
                        _NODE_COLUMNS,
                        (tree, height, index, sizes[height], digest),
                        strict=True,
                    )
                )
            )
            if height < self.band_levels:
                queue.send((height + 1, index // self.fan_out), index, digest)
        return pa.Table.from_pylist(nodes, tile.select(_NODE_COLUMNS).schema)

    def sweep_down(self, tile: pa.Table) -> pa.Table:
        """Return the tile's inputs with their ``proof``, given its nodes and a row with its top node's proof."""
        heights, indexes, sizes, digests = (
            tile[name].to_pylist() for name in _NODE_COLUMNS[1:]
        )
        top_row = heights.index(self.band_levels)
        descendants = (row for row in range(len(tile)) if row != top_row)
        # Negate the labels so the min-heap visits nodes in reverse order.
        queue = MessageQueue(
            ((-heights[row] - 1, -(indexes[row] // self.fan_out)), indexes[row], row)
            for row in descendants
        )
        queue.send(
            (-heights[top_row], -indexes[top_row]),
            _FROM_PARENT,
            tile["proof"][top_row].as_py(),
        )
        proofs = {}
        for _, (parent_proof, *children) in queue:
            siblings = [digests[row] for row in children]
            for position, row in enumerate(children):
                step = {
                    "before": "".join(siblings[:position]),
                    "after": "".join(siblings[position + 1 :]),
                }
                proof = [step, *parent_proof] if sizes[row] > 1 else parent_proof
                if heights[row]:
                    queue.send((-heights[row], -indexes[row]), _FROM_PARENT, proof)
                else:
                    proofs[row] = proof
        input_nodes = tile.drop_columns(["proof", "notice"]).take(list(proofs))
        input_nodes = input_nodes.append_column(
            "proof", pa.array(proofs.values(), tile["proof"].type)
        )
        return input_nodes.append_column(
            "notice", tile["notice"].take([top_row] * len(proofs))
        )

    def each_tile(
        self,
        messages: DataFrame,
        sweep: Callable[[pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Group a band's ``messages`` by tile and apply ``sweep`` to each group."""
        widths = F.lit(
            [self.fan_out**levels for levels in range(self.band_levels, -1, -1)]
        )
        tiled = messages.withColumn(
            "tile",
            F.call_function("div", F.col("index"), F.get(widths, F.col("height"))),
        )
        grouped = tiled.repartitionByRange("tree", "tile").groupBy("tree", "tile")
        return grouped.applyInArrow(
            lambda tile: sweep(tile).select(schema.names), schema
        )


@dataclass(frozen=True)
class Forest:
    """Merkle trees over ``leaves``, with the nodes materialized for each band by the forward sweep."""

    shape: TileShape
    leaves: DataFrame
    bands: list[DataFrame]

    @classmethod
    def grow(cls, leaves: DataFrame, shape: TileShape) -> "Forest":
        """Build the trees from rows of ``tree``, ``index``, ``size``, ``digest`` and a ``payload`` of any type."""
        leaves = stored(
            leaves.withColumn("height", F.lit(0)).select(*_NODE_COLUMNS, "payload")
        )
        max_leaves = leaves.agg(F.max("size")).first()[0] or 0
        inputs, bands = leaves.select(_NODE_COLUMNS), []
        while not bands or max_leaves > shape.fan_out ** (
            shape.band_levels * len(bands)
        ):
            bands.append(stored(shape.each_tile(inputs, shape.sweep_up, inputs.schema)))
            inputs = _next_band_inputs(bands[-1], shape)
        return cls(shape, leaves, bands)

    def write(self, path: str) -> None:
        """Write the trees to a new directory. Metadata is written last, so a partial write cannot be read."""
        for name, nodes in [("leaves", self.leaves), *enumerate(self.bands)]:
            nodes.write.parquet(f"{path}/{name}")
        metadata = {"shape": asdict(self.shape), "bands": len(self.bands)}
        files.write_note(self.leaves.sparkSession, f"{path}/forest.json", metadata)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest saved to ``path`` by :meth:`write`."""
        if not (metadata := files.read_metadata(spark, f"{path}/forest.json")):
            raise FileNotFoundError(f"{path} holds no complete trees")
        leaves, *bands = (
            spark.read.parquet(f"{path}/{name}")
            for name in ["leaves", *range(metadata["bands"])]
        )
        return cls(TileShape(**metadata["shape"]), leaves, bands)

    @property
    def roots(self) -> DataFrame:
        """The root ``digest`` of each ``tree``."""
        return _next_band_inputs(self.bands[-1], self.shape).select("tree", "digest")

    def proofs(self, root_proofs: DataFrame) -> DataFrame:
        """Compute each leaf's inclusion proof with a backward sweep.

        ``root_proofs`` has one row per ``tree``, with its root's ``proof`` and a ``notice`` to copy to every leaf.
        Returns each leaf's ``tree``, ``index``, ``digest``, ``payload``, ``proof`` and ``notice``.
        """
        shape = self.shape
        node_proofs = root_proofs.withColumn("index", F.lit(0).cast("long"))
        inputs = [
            self.leaves,
            *(_next_band_inputs(band, shape) for band in self.bands[:-1]),
        ]
        for band, band_inputs in zip(
            reversed(self.bands), reversed(inputs), strict=True
        ):
            top_nodes = stored(
                node_proofs.select(
                    "tree",
                    F.lit(shape.band_levels).alias("height"),
                    "index",
                    "proof",
                    "notice",
                )
            )
            inner_nodes = band.filter(F.col("height") < shape.band_levels)
            messages = band_inputs.unionByName(inner_nodes, allowMissingColumns=True)
            messages = messages.unionByName(top_nodes, allowMissingColumns=True)
            node_proofs = shape.each_tile(
                messages, shape.sweep_down, messages.drop("height", "size").schema
            )
        return node_proofs


def _next_band_inputs(band: DataFrame, shape: TileShape) -> DataFrame:
    """Return a band's top nodes with ``height`` reset to 0, as inputs to the next band."""
    return band.filter(F.col("height") == shape.band_levels).withColumn(
        "height", F.lit(0)
    )
