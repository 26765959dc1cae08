"""Batched shuffle for large numbers of small records, such as one per word of a corpus.

A task packs all its records for a shard into a single row (a packet), with one binary column per
field. Spark partitions, shuffles and recovers these rows as usual, but its per-row overhead is
amortized over their records. The shard count is chosen so that each shard fits in a task's memory.

With millions of shards, each packet would hold only one record. Above ``MAX_FAN_OUT`` shards,
senders therefore write to groups of shards (zones), where relay tasks combine records from many
senders and forward them. This keeps packets full at any scale; one relay stage supports up to 268
million shards.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hitparade.llm.kernels import varint
from hitparade.llm.kernels.hashing import bucketize, mix64
from hitparade.llm.kernels.ragged import Ragged, run_offsets
from hitparade.llm.tasks import map_chunks
from hitparade.sources.scratch import materialize

SHARD_RECORDS = 500_000

# This many shards add up to about 128 MB of records.
SHARDS_PER_TASK = 16

# Up to this fan-out a packet holds dozens of records, so row overhead is cheaper than another shuffle.
MAX_FAN_OUT = 2**14

# Field type for non-negative integers that are usually small.
VARINT = "varint"

MAX_HOT_KEYS = 2**20

# Expected number of sampled texts containing a key that is right at the hot key threshold.
_HOT_HITS = 8

# Readers load a whole row group of binary values into memory, so keep row groups small.
_LARGE_CELLS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 * 2**20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
    "parquet.enable.dictionary": "false",
}


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` with Parquet options tuned for large values."""
    return materialize(df, purpose, _LARGE_CELLS)


def shard_count(spark: SparkSession, total: int, per_shard: int = SHARD_RECORDS) -> int:
    """Return enough shards to hold ``total`` at about ``per_shard`` each and to use every core."""
    return max(math.ceil(total / per_shard), 4 * spark.sparkContext.defaultParallelism)


def repartition_for_shards(
    df: DataFrame, n_shards: int, shards_per_task: int, *keys: str
) -> DataFrame:
    """Repartition by ``keys`` if the default shuffle partitions would exceed ``shards_per_task``."""
    n_partitions = math.ceil(n_shards / shards_per_task)
    if n_partitions > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        return df.repartition(n_partitions, *keys)
    return df


def group_by_shard(
    df: DataFrame, n_shards: int, shards_per_task: int, *keys: str
) -> GroupedData:
    """Group by ``keys``, with at most about ``shards_per_task`` groups per task."""
    return repartition_for_shards(df, n_shards, shards_per_task, *keys).groupBy(*keys)


class Packets:
    """The packet format for a record type: a NumPy dtype or ``VARINT`` for each field."""

    def __init__(self, n_shards: int = 1, /, **fields: type | str) -> None:
        self._n_shards, self._fields = n_shards, fields
        payload_schema = ", ".join(f"{name} binary" for name in fields)
        self.schema = f"shard bigint, sender bigint, n_records bigint, {payload_schema}"

    def between(self, n_shards: int) -> "Packets":
        """Return the direct or multi-hop format for shuffling these records to ``n_shards``."""
        packets_cls = Packets if n_shards <= MAX_FAN_OUT else _MultiHopPackets
        return packets_cls(n_shards, **self._fields)

    def pack(
        self, shards: np.ndarray, sender: int = 0, **fields: np.ndarray
    ) -> pa.RecordBatch:
        """Serialize records into one row per destination shard, preserving their order."""
        sort_keys = shards.astype(np.min_scalar_type(shards.max(initial=0)))
        order = np.argsort(sort_keys, kind="stable")
        offsets = run_offsets(sort_keys[order])
        columns = {
            "shard": shards[order[offsets[:-1]]],
            "sender": np.full(len(offsets) - 1, sender, np.int64),
            "n_records": np.diff(offsets),
        }
        for name, dtype in self._fields.items():
            if dtype == VARINT:
                encoded = varint.encode(fields[name][order])
                columns[name] = Ragged(
                    encoded.values, encoded.offsets[offsets]
                ).to_arrow()
            else:
                columns[name] = Ragged(
                    fields[name].astype(dtype, copy=False)[order], offsets
                ).to_arrow()
        return pa.record_batch(columns)

    def unpack(self, rows: pa.Table) -> SimpleNamespace:
        """Deserialize packets into one array per field plus ``sender``, sorted by sender."""
        rows = rows.sort_by("sender")
        fields = {
            "sender": np.repeat(rows["sender"].to_numpy(), rows["n_records"].to_numpy())
        }
        for name, dtype in self._fields.items():
            data = Ragged.from_arrow(rows[name]).values
            fields[name] = varint.decode(data) if dtype == VARINT else data.view(dtype)
        return SimpleNamespace(**fields)

    def relayed(self, packets: DataFrame) -> DataFrame:
        """Route ``packets`` through any relay stages so that ``shard`` is the final destination."""
        return packets

    def grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        """Group by the ``keys`` that identify a shard, scaling task count with shard count."""
        return group_by_shard(df, self._n_shards, SHARDS_PER_TASK, *keys)

    def reduce(
        self,
        packets: DataFrame,
        reducer: Callable[[int, SimpleNamespace], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle ``packets`` and call ``reducer`` with each shard's id and records."""

        def reduce_shard(key, rows):
            return pa.Table.from_batches([reducer(key[0].as_py(), self.unpack(rows))])

        return self.grouped(self.relayed(packets), "shard").applyInArrow(
            reduce_shard, schema
        )


class _MultiHopPackets(Packets):
    """Packets routed via progressively smaller zones. Records carry their origin and target."""

    def __init__(self, n_shards: int, /, **fields: type | str) -> None:
        super().__init__(n_shards, **fields, origin=VARINT, target=VARINT)
        n_hops = math.ceil(math.log(n_shards, MAX_FAN_OUT))
        fan_out = math.ceil(n_shards ** (1 / n_hops))
        self._n_zones = [fan_out**hop for hop in range(1, n_hops)]

    def pack(
        self, shards: np.ndarray, sender: int = 0, **fields: np.ndarray
    ) -> pa.RecordBatch:
        return self._send(
            0, fields | {"origin": np.full(len(shards), sender), "target": shards}
        )

    def _send(self, hop: int, records: dict[str, np.ndarray]) -> pa.RecordBatch:
        destinations = records["target"]
        if hop < len(self._n_zones):
            destinations = bucketize(mix64(destinations), self._n_zones[hop])
        return super().pack(
            destinations, **{name: records[name] for name in self._fields}
        )

    def unpack(self, rows: pa.Table) -> SimpleNamespace:
        records = super().unpack(rows)
        records.sender, order = records.origin, np.argsort(
            records.origin, kind="stable"
        )
        return SimpleNamespace(
            **{name: values[order] for name, values in vars(records).items()}
        )

    def relayed(self, packets: DataFrame) -> DataFrame:
        for hop in range(len(self._n_zones)):
            packets = self._relay(packets, hop)
        return packets

    def _relay(self, packets: DataFrame, hop: int) -> DataFrame:
        def forward_packets(rows):
            return pa.Table.from_batches([self._send(hop + 1, vars(self.unpack(rows)))])

        # Salt each zone with one value per shard, so a relay group is about the size of a shard.
        # The salt comes from the partition id, so it is stable across retries and batch boundaries.
        salt = F.spark_partition_id() % math.ceil(self._n_shards / self._n_zones[hop])
        salted_groups = self.grouped(packets.withColumn("lane", salt), "shard", "lane")
        return salted_groups.applyInArrow(forward_packets, self.schema)


@dataclass(frozen=True)
class HotKeys:
    """Keys that occur in so many texts that routing them to a single shard would cause skew.

    They only affect how work is distributed, never the results.
    """

    keys: pd.Index
    n_texts: np.ndarray
    first_holder: np.ndarray

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hot keys in ``keys`` and their indices in this table."""
        indices = (
            self.keys.get_indexer(keys) if len(self.keys) else np.zeros(0, np.int64)
        )
        positions = np.flatnonzero(indices >= 0)
        return positions, indices[positions]


def detect_hot_keys(
    texts: DataFrame, extract_keys: Callable[[pa.Array], Ragged], min_texts: int
) -> HotKeys:
    """Sample ``texts`` to find keys estimated to occur in at least ``min_texts`` of them.

    ``extract_keys`` returns each text's distinct keys. Only the ``MAX_HOT_KEYS`` most frequent
    keys are kept.
    """
    stride = max(min_texts // _HOT_HITS, 1)

    def explode_keys(chunk: pa.RecordBatch) -> pa.RecordBatch:
        keys = extract_keys(chunk["text"])
        doc_ids = keys.each(chunk["doc_id"].to_numpy())
        return pa.record_batch({"key": keys.values.view(np.int64), "doc_id": doc_ids})

    sampled = texts.where(F.xxhash64("doc_id") % stride == 0).select("doc_id", "text")
    top_keys = (
        map_chunks(sampled, explode_keys, "key bigint, doc_id bigint")
        .groupBy("key")
        .agg(
            (F.count("*") * stride).alias("n_texts"),
            F.min("doc_id").alias("first_holder"),
        )
        .where(F.col("n_texts") >= min_texts)
        .orderBy(F.desc("n_texts"), "key")
        .limit(MAX_HOT_KEYS)
        .toArrow()
    )
    keys, n_texts, min_doc_ids = (column.to_numpy() for column in top_keys.columns)
    return HotKeys(pd.Index(keys.view(np.uint64)), n_texts, min_doc_ids)
