"""Stores a corpus as a single stream of token ids, in binary shards that support random access.

Tasks write shards (see `direct_codes`) under file names unique to each attempt, and Spark then commits a manifest
of shards from successful tasks. Readers use the manifest, so orphaned files from a lost executor are never read.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    explode,
    sequence,
    shiftright,
    xxhash64,
)

from wardlight.llm.arrays import (
    binary_column,
    list_column,
    lengths_to_offsets,
    run_offsets,
)
from wardlight.llm.direct_codes import ShardReader, write_shard
from wardlight.llm.tasks import iter_text_slices, use_small_batches
from wardlight.llm.tokenizing import ENCODER_SLICE_BYTES, Encoder, Tokenizer
from wardlight.operators.keyed import with_join_hint
from wardlight.operators.ordering import with_running_totals
from wardlight.sources import folders
from wardlight.workspace import scratch, get_shuffle_partitions

_SHARD_ENTRY_SCHEMA = "block long, number long, file string, n_docs long, n_tokens long"
# Approximate number of tokens decoded per read. Documents are never split across reads.
_TOKENS_PER_READ = 2**20
# Positions and shards are bucketed into pages of 2**22 tokens, turning the range lookup into an equi-join.
_PAGE_BITS = 22


@dataclass(frozen=True)
class TokenStore:
    """Token shards and their manifest, stored in ``folder``, which must be accessible to all executors."""

    spark: SparkSession
    folder: str

    def write(
        self,
        docs: DataFrame,
        tokenizer: Tokenizer,
        end_id: int,
        shard_tokens: int = 2**22,
    ) -> None:
        """Tokenize each full text, append ``end_id``, and write the documents in ascending ``doc_id`` order.

        A shard is closed after the document that brings it to ``shard_tokens``. Null and empty texts are stored as
        just ``end_id``. Null document ids sort last, ties are broken by a hash of the text, and duplicate rows are
        preserved. Empty input produces an empty store. Raises `FileExistsError` if the folder already holds a store.
        """
        if folders.exists(self.spark, self._manifest_path):
            raise FileExistsError(f"{self.folder} already holds a token store")
        use_small_batches(docs.sparkSession)
        folders.create(self.spark, f"{self.folder}/shards")
        shards_uri = self._shards_uri

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, path = folders.resolve_arrow_filesystem(shards_uri)
            partition_id = TaskContext.get().partitionId()
            for shard_index, shard in enumerate(
                _iter_shard_batches(batches, tokenizer(), shard_tokens)
            ):
                offsets = lengths_to_offsets(
                    pc.list_value_length(shard["ids"]).to_numpy()
                )
                ids = np.insert(shard["ids"].flatten().to_numpy(), offsets[1:], end_id)
                name = f"{partition_id:06d}-{shard_index:05d}-{uuid.uuid4().hex}.dac"
                with filesystem.open_output_stream(f"{path}/{name}") as sink:
                    write_shard(
                        sink, shard["doc_id"], offsets + np.arange(len(offsets)), ids
                    )
                entry = {
                    "block": partition_id,
                    "number": shard_index,
                    "file": name,
                    "n_docs": len(shard),
                    "n_tokens": len(ids),
                }
                yield pa.RecordBatch.from_pylist([entry])

        # Sort before tokenizing, because range partitioning evaluates its input twice.
        sort_keys = asc_nulls_last("doc_id"), col("version")
        sorted_docs = (
            docs.select(
                col("doc_id").cast("long"), "text", xxhash64("text").alias("version")
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        with scratch(self.spark) as materializer:
            entries = materializer(
                sorted_docs.mapInArrow(write_partition, _SHARD_ENTRY_SCHEMA)
            )
            manifest = with_running_totals(entries, "number", {"stop": col("n_tokens")})
            start = (col("stop") - col("n_tokens")).alias("start")
            manifest.select("file", start, "n_tokens", "n_docs").write.parquet(
                self._manifest_path
            )

    def manifest(self) -> DataFrame:
        """Read each shard's ``file``, ``start`` offset in the token stream, ``n_tokens`` and ``n_docs``."""
        return self.spark.read.parquet(self._manifest_path)

    def documents(self, packed: bool = False) -> DataFrame:
        """Read each document's ``doc_id``, ``start`` offset, ``n_tokens`` and ``ids``, including the end id.

        If ``packed``, the ids are returned as one binary value of little-endian 32-bit integers instead of an array.
        """
        shards_uri = self._shards_uri
        to_column = binary_column if packed else list_column

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with _open_shard(shards_uri, entry["file"]) as shard:
                    doc_ids, offsets = shard.documents()
                    for start, stop in pairwise(
                        run_offsets(offsets[:-1] // _TOKENS_PER_READ).tolist()
                    ):
                        bounds = offsets[start : stop + 1]
                        ids = to_column(
                            shard.tokens(int(bounds[0]), int(bounds[-1])),
                            bounds - bounds[0],
                        )
                        columns = [
                            doc_ids[start:stop],
                            entry["start"] + bounds[:-1],
                            np.diff(bounds),
                            ids,
                        ]
                        yield pa.record_batch(
                            columns, names=["doc_id", "start", "n_tokens", "ids"]
                        )

        output_schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return (
            self.manifest()
            .repartition(get_shuffle_partitions(self.spark))
            .mapInArrow(read_partition, output_schema)
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each stream ``position``. Null and out-of-range positions are dropped."""
        shards_uri = self._shards_uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_positions, shard_starts = (
                    batch["position"].to_numpy(),
                    batch["start"].to_numpy(),
                )
                for start, stop in pairwise(run_offsets(shard_starts).tolist()):
                    with _open_shard(shards_uri, batch["file"][start].as_py()) as shard:
                        ids = [
                            shard.tokens(offset, offset + 1)
                            for offset in (
                                batch_positions[start:stop] - shard_starts[start]
                            ).tolist()
                        ]
                    yield pa.record_batch(
                        {
                            "position": batch_positions[start:stop],
                            "token_id": np.concatenate(ids),
                        }
                    )

        position = col("position")
        first_position = col("start")
        last_position = col("start") + col("n_tokens") - 1
        page_range = sequence(
            shiftright(first_position, _PAGE_BITS),
            shiftright(last_position, _PAGE_BITS),
        )
        shard_pages = self.manifest().withColumn("page", explode(page_range))
        return (
            positions.select(position.cast("long"))
            .withColumn("page", shiftright(position, _PAGE_BITS))
            .join(with_join_hint(shard_pages), "page")
            .filter(position.between(first_position, last_position))
            .sortWithinPartitions(position)
            .mapInArrow(read_partition, "position long, token_id int")
        )

    @property
    def _manifest_path(self) -> str:
        return f"{self.folder}/manifest"

    @property
    def _shards_uri(self) -> str:
        return folders.to_uri(self.spark, f"{self.folder}/shards")


def _iter_shard_batches(
    batches: Iterator[pa.RecordBatch], encoder: Encoder, shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Encode the documents and yield one batch per shard, preserving input order."""
    buffered, remaining_capacity = [], shard_tokens
    for docs in iter_text_slices(batches, ENCODER_SLICE_BYTES):
        encoded = pa.record_batch(
            {"doc_id": docs["doc_id"], "ids": encoder.encode(docs["text"])}
        )
        while len(encoded):
            end_offsets = np.cumsum(pc.list_value_length(encoded["ids"]).to_numpy() + 1)
            n_docs = min(
                int(np.searchsorted(end_offsets, remaining_capacity)) + 1, len(encoded)
            )
            buffered.append(encoded[:n_docs])
            encoded = encoded[n_docs:]
            remaining_capacity = remaining_capacity - end_offsets[n_docs - 1]
            if remaining_capacity <= 0:
                shard = pa.concat_batches(buffered)
                buffered = []
                remaining_capacity = shard_tokens
                yield shard
    if buffered:
        yield pa.concat_batches(buffered)


@contextmanager
def _open_shard(shards_uri: str, name: str) -> Iterator[ShardReader]:
    filesystem, path = folders.resolve_arrow_filesystem(shards_uri)
    with filesystem.open_input_file(f"{path}/{name}") as source:
        yield ShardReader(source)
